-- uses: touches
SELECT utm_source, utm_medium, count(*) AS conversions_touched,
  sum(1 / players) AS credit_conversions, sum(amount / players) AS credit_revenue
FROM (
  SELECT *, count(*) OVER (PARTITION BY conversion_id) AS players
  FROM (SELECT DISTINCT conversion_id, amount, utm_source, utm_medium FROM touches)
)
GROUP BY ALL
