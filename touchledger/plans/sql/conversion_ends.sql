-- uses: touches
SELECT conversion_id, f.total_touches,
  f.utm_source AS first_source, f.utm_medium AS first_medium, f.utm_campaign AS first_campaign,
  l.utm_source AS last_source, l.utm_medium AS last_medium, l.utm_campaign AS last_campaign,
  f.amount AS credit_revenue
FROM touches f
JOIN touches l USING (conversion_id)
WHERE f.touch_order = 1 AND l.touch_order = l.total_touches
