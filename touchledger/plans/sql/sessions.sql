-- uses: labelled_events
SELECT concat(user_id, '_', session_num) AS session_id, user_id,
  min(event_ts) OVER visit AS session_start, max(event_ts) OVER visit AS session_end,
  utm_source AS entry_source, utm_medium AS entry_medium, utm_campaign AS entry_campaign
FROM labelled_events
WINDOW visit AS (PARTITION BY user_id, session_num)
QUALIFY is_session_start
