-- uses: touches, spend
SELECT date_trunc('month', date)::DATE AS month_start, utm_source,
  coalesce(sum(weight), 0) AS new_customers, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS cost,
  cost / nullif(new_customers, 0) AS cac
FROM (
  SELECT date, utm_source, weight, NULL AS paid
  FROM touches
  WHERE conversion_type = 'purchase'
  QUALIFY rank() OVER (PARTITION BY user_id ORDER BY conversion_ts, conversion_id) = 1
  UNION ALL
  SELECT date, utm_source, NULL, cost FROM spend WHERE date IS NOT NULL AND utm_source IS NOT NULL
)
GROUP BY month_start, utm_source
