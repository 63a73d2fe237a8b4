SELECT date_trunc('hour', event_ts) AS hour_start, utm_source, utm_medium, count(*) AS events,
  count(*) FILTER (event_type = 'signup') AS signups,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  coalesce(sum(revenue) FILTER (event_type IN ('signup', 'purchase')), 0)::DECIMAL(28, 2) AS revenue
FROM web_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
