-- uses: touches
SELECT utm_source, utm_medium, utm_campaign,
  sum(weight) AS conversions_all, sum(weight * amount) AS revenue_all,
  sum(weight * kept) AS conversions_kept, sum(weight * amount * kept) AS revenue_kept
FROM touches
JOIN (
  SELECT user_id, (count(event_ts) <= 1000)::INT AS kept FROM web_events GROUP BY ALL
) USING (user_id)
GROUP BY ALL
