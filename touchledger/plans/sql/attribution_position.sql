-- uses: credited_touches
SELECT conversion_id, touch_order, model, utm_source, utm_medium, utm_campaign,
  weight, credit_conversions, credit_revenue
FROM credited_touches
WHERE model = 'position_based'
