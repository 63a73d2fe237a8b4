-- uses: touches, spend
SELECT date, utm_source, utm_medium, utm_campaign,
  if((date || utm_source || utm_medium || utm_campaign) IS NULL, 'null_key', 'no_credit') AS reason,
  count(*) AS spend_rows, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM spend
ANTI JOIN touches USING (date, utm_source, utm_medium, utm_campaign)
GROUP BY ALL
