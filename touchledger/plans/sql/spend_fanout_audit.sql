-- uses: spend
SELECT date, utm_source, utm_medium, utm_campaign, count(*) AS spend_rows,
  count(*) - count(DISTINCT [cost]) AS exact_repeats,
  coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
  coalesce(sum(DISTINCT cost), 0)::DECIMAL(28, 2) AS cost_without_repeats
FROM spend
WHERE date IS NOT NULL AND (utm_source || utm_medium || utm_campaign) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
