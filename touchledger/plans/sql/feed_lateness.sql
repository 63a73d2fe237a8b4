-- uses: feed_lines
SELECT *,
  sum(lines) OVER (PARTITION BY received_on ORDER BY days_late)
    / sum(lines) OVER (PARTITION BY received_on) AS share_no_later
FROM (
  SELECT received_at::DATE AS received_on,
    (received_at::DATE - (@time(event_ts))::DATE)::INT AS days_late,
    count(*) AS lines, count(*) FILTER (event_type IN ('signup', 'purchase')) AS conversions
  FROM feed_lines
  WHERE @time(event_ts) IS NOT NULL
  GROUP BY ALL
)
