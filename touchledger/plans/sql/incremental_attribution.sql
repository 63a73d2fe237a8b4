-- uses: merged_events
SELECT date, utm_source, utm_medium, utm_campaign,
  sum(weight * (1 - merged)) AS conversions_before, sum(weight * merged) AS conversions_after,
  sum(weight * amount * (1 - merged)) AS revenue_before,
  sum(weight * amount * merged) AS revenue_after
FROM (
  SELECT *, 0 AS merged FROM @query(touches)
  UNION ALL
  (WITH web_events AS (FROM merged_events) SELECT *, 1 FROM @query(touches))
)
GROUP BY ALL
