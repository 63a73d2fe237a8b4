-- uses: touches
SELECT conversion_type, total_touches,
  (epoch_us(conversion_ts) - epoch_us(session_start)) // 86400000000 AS lag_days,
  count(*) AS conversions, sum(amount)::DECIMAL(28, 2) AS revenue
FROM touches
WHERE touch_order = 1
GROUP BY ALL
