-- Each model's credit per day of conversion and channel.
-- uses: credited_touches
SELECT model, date, utm_source, utm_medium, utm_campaign, sum(weight) AS conversions,
  sum(weight * (conversion_type = 'purchase')::INT) AS customers, sum(credit_revenue) AS revenue
FROM credited_touches
GROUP BY ALL
