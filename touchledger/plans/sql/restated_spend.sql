-- uses: accepted_spend, spend
SELECT * EXCLUDE (received_at)
FROM (FROM accepted_spend WHERE date IS NOT NULL UNION ALL BY NAME FROM spend)
QUALIFY 1 = rank() OVER (
  PARTITION BY date, utm_source, utm_medium, utm_campaign
  ORDER BY received_at DESC NULLS LAST, file_name DESC
)
