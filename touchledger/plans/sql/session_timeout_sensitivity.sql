-- uses: labelled_events, conversions
SELECT timeout_minutes, utm_source, count(DISTINCT event_id) AS sessions,
  coalesce(sum(weight), 0) AS credit_conversions,
  coalesce(sum(weight * revenue), 0) AS credit_revenue
FROM (
  SELECT timeout_minutes, utm_source, event_id, c.revenue,
    nullif(count(conversion_id) OVER (PARTITION BY timeout_minutes, conversion_id), 0) AS n,
    row_number() OVER (PARTITION BY timeout_minutes, conversion_id ORDER BY user_seq) AS place,
    if(n < 3 OR n IS NULL, 1 / n, if(place IN (1, n), 0.4, 0.2 / (n - 2))) AS weight
  FROM (SELECT *, unnest([5, 15, 30, 60, 120]) AS timeout_minutes FROM labelled_events) e
  LEFT JOIN conversions c ON c.user_id = e.user_id AND c.event_ts >= e.event_ts
  WHERE e.user_id IS NOT NULL AND e.event_ts IS NOT NULL
    AND (prev_ts IS NULL OR utm_campaign IS DISTINCT FROM prev_campaign
      OR e.event_ts > prev_ts + to_minutes(timeout_minutes))
)
GROUP BY ALL
