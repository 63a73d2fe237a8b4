-- uses: credited_touches
SELECT conversion_id, model, date, utm_source, utm_medium, utm_campaign,
  weight, credit_conversions, credit_revenue
FROM credited_touches
