-- uses: touches
SELECT conversion_id, utm_source, utm_medium, utm_campaign, count(*) AS touches,
  sum(share) AS weight, sum(share * amount) AS credit_revenue
FROM (
  SELECT *,
    pow(0.5, (epoch_us(conversion_ts) - epoch_us(session_start)) / 604800e6) AS score,
    score / sum(score) OVER (PARTITION BY conversion_id) AS share
  FROM touches
)
GROUP BY ALL
