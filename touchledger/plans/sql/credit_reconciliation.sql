SELECT date, unnest(['first_touch', 'last_touch', 'position_based']) AS model,
  * EXCLUDE (date),
  (conversions - uncredited_conversions)::DOUBLE AS credit_conversions,
  (revenue - uncredited_revenue)::DOUBLE AS credit_revenue
FROM (
  SELECT event_ts::DATE AS date, count(*) AS conversions,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (untracked) AS uncredited_conversions,
    coalesce(sum(revenue) FILTER (untracked), 0)::DECIMAL(28, 2) AS uncredited_revenue
  FROM (SELECT *, user_id IS NULL OR event_ts IS NULL AS untracked FROM web_events)
  WHERE event_type IN ('signup', 'purchase')
  GROUP BY ALL
)
