-- Every event with its predecessor and the number of its session.
SELECT *, sum(is_session_start::INT) OVER history::BIGINT AS session_num
FROM (
  SELECT *,
    row_number() OVER history - 1 AS user_seq,
    lag(event_ts) OVER history AS prev_ts,
    lag(utm_campaign) OVER history AS prev_campaign,
    prev_ts IS NULL
      OR utm_campaign IS DISTINCT FROM prev_campaign
      OR coalesce(event_ts > prev_ts + INTERVAL 30 MINUTE, false) AS is_session_start
  FROM web_events
  WINDOW history AS (PARTITION BY user_id ORDER BY event_ts NULLS LAST, event_id)
)
WINDOW history AS (PARTITION BY user_id ORDER BY user_seq)
