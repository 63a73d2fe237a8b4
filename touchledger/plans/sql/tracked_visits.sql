-- The sessions of the events that have a user and a time.
-- uses: labelled_events
SELECT *,
  concat(user_id, '_', session_num) AS session_id,
  event_ts AS session_start,
  max(event_ts) OVER visit AS session_end,
  count(*) OVER visit AS events,
  count(*) FILTER (event_type IN ('signup', 'purchase')) OVER visit > 0 AS converted
FROM labelled_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW visit AS (PARTITION BY user_id, session_num)
QUALIFY is_session_start
