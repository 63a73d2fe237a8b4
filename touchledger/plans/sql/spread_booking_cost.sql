-- uses: export_bookings
SELECT date + day::INT AS date, utm_source, utm_medium, utm_campaign, count(*) AS bookings,
  (sum(cents // days + if(day = 0, cents % days, 0)) * 0.01)::DECIMAL(28, 2) AS cost,
  sum(if(day = 0, booked, 0))::DECIMAL(28, 2) AS booked_cost
FROM (
  SELECT *, unnest(range(days)) AS day
  FROM (
    SELECT * RENAME (cost AS booked), (cost::DECIMAL(28, 2) * 100)::BIGINT AS cents,
      greatest(TRY_CAST(regexp_extract(lower(duration), '^ *(\d{1,4}) days? *$', 1) AS INT), 1)
        AS days
    FROM export_bookings
  )
)
GROUP BY 1, 2, 3, 4
