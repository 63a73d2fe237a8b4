-- uses: conversions, tracked_visits
SELECT c.conversion_id, c.user_id, c.event_ts, count(*) AS matching_sessions,
  min(session_num) AS first_session_num, max(session_num) AS last_session_num
FROM conversions c
JOIN tracked_visits v ON v.user_id = c.user_id AND c.event_ts BETWEEN session_start AND session_end
GROUP BY ALL
HAVING count(*) > 1
