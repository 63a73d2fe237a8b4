-- uses: export_bookings, tracked_visits, touches
SELECT date_trunc('week', day)::DATE AS week_start, utm_source,
  coalesce(sum(clicks), 0) AS reported_clicks,
  coalesce(sum(clicks * rate), 0) AS reported_conversions,
  count(session_id) AS sessions, coalesce(sum(weight), 0) AS attributed_conversions,
  if(reported_clicks > 0, sessions / reported_clicks, NULL) AS sessions_per_click,
  if(attributed_conversions > 0, reported_conversions / attributed_conversions, NULL) AS claim_ratio
FROM (
  SELECT date AS day, utm_source, (@number(click_count))::DOUBLE AS clicks,
    (@number(conversion_rate))::DOUBLE AS rate
  FROM export_bookings
  UNION ALL BY NAME
  SELECT session_start::DATE AS day, utm_source, session_id FROM tracked_visits
  UNION ALL BY NAME
  SELECT session_start::DATE AS day, utm_source, weight FROM touches
)
GROUP BY 1, 2
