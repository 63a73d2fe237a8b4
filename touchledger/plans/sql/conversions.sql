-- uses: labelled_events
SELECT event_id AS conversion_id, user_id,
  if(event_ts IS NULL, NULL, user_id || '_' || session_num) AS session_id,
  event_ts, event_type AS conversion_type, revenue
FROM labelled_events
WHERE event_type IN ('signup', 'purchase')
