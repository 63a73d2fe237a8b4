-- uses: roi_cells
SELECT *,
  if(conversions > 0, cost / conversions, NULL) AS cpa,
  if(customers > 0, cost / customers, NULL) AS cac,
  if(cost > 0, revenue / cost, NULL) AS roas
FROM (
  SELECT coalesce(sum(conversions), 0) AS conversions, coalesce(sum(customers), 0) AS customers,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
  FROM roi_cells
)
