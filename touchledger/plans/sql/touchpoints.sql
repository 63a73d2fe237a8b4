-- uses: touches
SELECT conversion_id, user_id, session_id, conversion_ts, utm_source, utm_medium, utm_campaign,
  touch_order, total_touches
FROM touches
