-- uses: roi_cells
SELECT *,
  if(conversions > 0, cost / conversions, NULL) AS cpa,
  if(customers > 0, cost / customers, NULL) AS cac,
  if(cost > 0, revenue / cost, NULL) AS roas
FROM (
  SELECT grouping(date, utm_source, utm_medium, utm_campaign)::INT AS rolled_up,
    date, utm_source, utm_medium, utm_campaign, sum(conversions) AS conversions,
    sum(customers) AS customers, sum(revenue) AS revenue, sum(cost)::DECIMAL(28, 2) AS cost
  FROM roi_cells
  GROUP BY CUBE (date, utm_source, utm_medium, utm_campaign)
  HAVING count(*) > 0
)
