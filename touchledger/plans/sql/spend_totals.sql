-- uses: accepted_spend
SELECT date, utm_source, utm_medium, utm_campaign, count(*) AS spend_rows,
  count(DISTINCT file_name) AS files, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM accepted_spend
WHERE date IS NOT NULL
GROUP BY ALL
