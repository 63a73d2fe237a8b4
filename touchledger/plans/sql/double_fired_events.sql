SELECT event_ts::DATE AS date, event_type, count(*) AS surplus_events,
  coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS surplus_revenue
FROM (
  SELECT * FROM web_events
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  QUALIFY 1 < row_number() OVER (
    PARTITION BY user_id, event_ts, event_type, utm_source, utm_medium, utm_campaign,
      referrer, page_url, revenue
  )
)
GROUP BY ALL
