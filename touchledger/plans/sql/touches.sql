-- Every conversion with each of its touches, and the touch's position-based weight.
-- uses: conversions, tracked_visits
SELECT c.conversion_id, c.user_id, c.conversion_type, c.event_ts AS conversion_ts,
  c.event_ts::DATE AS date, coalesce(c.revenue, 0)::DECIMAL(18, 2) AS amount,
  v.session_id, v.session_start, v.utm_source, v.utm_medium, v.utm_campaign,
  v.session_num AS touch_order,
  count(*) OVER (PARTITION BY c.conversion_id) AS total_touches,
  if(total_touches < 3, 1 / total_touches,
    if(touch_order IN (1, total_touches), 0.4, 0.2 / (total_touches - 2))) AS weight
FROM conversions c
JOIN tracked_visits v ON v.user_id = c.user_id AND v.session_start <= c.event_ts
