-- uses: model_cells, spend
SELECT *,
  if(conversions > 0, round(cost / conversions, 4), NULL) AS cpa,
  if(customers > 0, round(cost / customers, 4), NULL) AS cac,
  if(cost > 0, round(revenue / cost, 4), NULL) AS roas
FROM (
  SELECT c.* EXCLUDE (model), coalesce(s.cost, 0)::DECIMAL(18, 2) AS cost
  FROM model_cells c
  LEFT JOIN spend s USING (date, utm_source, utm_medium, utm_campaign)
  WHERE model = 'position_based'
)
