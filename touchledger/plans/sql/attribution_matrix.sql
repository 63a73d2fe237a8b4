-- uses: touches
SELECT utm_campaign,
  sum(opens) AS first_touch_conversions, sum(opens * amount) AS first_touch_revenue,
  sum(closes) AS last_touch_conversions, sum(closes * amount) AS last_touch_revenue,
  sum(weight) AS position_based_conversions, sum(weight * amount) AS position_based_revenue
FROM (
  SELECT *, (touch_order = 1)::DOUBLE AS opens, (touch_order = total_touches)::DOUBLE AS closes
  FROM touches
)
GROUP BY ALL
