-- uses: touches
SELECT conversion_id, utm_source, utm_medium, utm_campaign, session_start,
  coalesce(utm_source, 'direct') = 'direct' AS fell_back,
  total_touches - touch_order AS touches_skipped, amount AS credit_revenue
FROM touches
QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY fell_back, touches_skipped) = 1
