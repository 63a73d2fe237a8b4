-- uses: labelled_events
SELECT event_id, user_id, event_ts, user_seq, prev_ts, prev_campaign, is_session_start, session_num,
  concat(user_id, '_', session_num) AS session_id
FROM labelled_events
