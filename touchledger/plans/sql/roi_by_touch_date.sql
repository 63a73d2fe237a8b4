-- uses: touches, spend
SELECT *,
  if(conversions > 0, cost / conversions, NULL) AS cpa,
  if(customers > 0, cost / customers, NULL) AS cac,
  if(cost > 0, revenue / cost, NULL) AS roas
FROM (
  SELECT date, utm_source, utm_medium, utm_campaign,
    coalesce(conversions, 0) AS conversions, coalesce(customers, 0) AS customers,
    coalesce(revenue, 0) AS revenue, coalesce(cost, 0)::DECIMAL(28, 2) AS cost
  FROM (
    SELECT session_start::DATE AS date, utm_source, utm_medium, utm_campaign,
      sum(weight) AS conversions, sum(weight) FILTER (conversion_type = 'purchase') AS customers,
      sum(weight * amount) AS revenue
    FROM touches
    GROUP BY ALL
  )
  FULL JOIN (
    SELECT * EXCLUDE (cost), sum(cost) AS cost
    FROM spend
    WHERE date IS NOT NULL AND (utm_source || utm_medium || utm_campaign) IS NOT NULL
    GROUP BY ALL
  ) USING (date, utm_source, utm_medium, utm_campaign)
)
