SELECT field, spelling,
  first_value(spelling) OVER (
    PARTITION BY field, @folded(spelling) ORDER BY events DESC, cost DESC, spelling DESC
  ) AS usual_spelling,
  events, cost
FROM (
  SELECT field, spelling, count(event_id) AS events, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
  FROM (FROM web_events UNION ALL BY NAME FROM ad_spend)
  UNPIVOT (spelling FOR field IN (utm_source, utm_medium, utm_campaign))
  GROUP BY ALL
)
QUALIFY spelling <> usual_spelling
