-- uses: tracked_visits
SELECT session_start::DATE AS date, utm_source, utm_medium, count(*) AS sessions,
  count(DISTINCT user_id) AS users, sum(v.events)::BIGINT AS events,
  avg((v.events = 1)::INT) AS bounce_rate,
  avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_seconds,
  avg(converted::INT) AS conversion_rate
FROM tracked_visits v
GROUP BY ALL
