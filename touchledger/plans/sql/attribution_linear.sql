-- uses: touches
SELECT date, utm_source, utm_medium, utm_campaign, count(*) AS touches,
  sum(1 / total_touches) AS credit_conversions, sum(amount / total_touches) AS credit_revenue
FROM touches
GROUP BY ALL
