-- uses: model_cells, spend
SELECT *,
  if(conversions > 0, cost / conversions, NULL) AS cpa,
  if(customers > 0, cost / customers, NULL) AS cac,
  if(cost > 0, revenue / cost, NULL) AS roas
FROM (
  SELECT c.*, coalesce(sum(s.cost), 0)::DECIMAL(28, 2) AS cost
  FROM model_cells c
  LEFT JOIN spend s USING (date, utm_source, utm_medium, utm_campaign)
  GROUP BY ALL
)
