-- uses: spend
WITH daily AS (
  SELECT * EXCLUDE (cost), coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost FROM spend GROUP BY ALL
)
SELECT * EXCLUDE (usual_cents), usual_cents / 100 AS usual_cost, cost * 100 / usual_cents AS factor
FROM (
  SELECT d.*, median((earlier.cost * 100)::DOUBLE) AS usual_cents
  FROM daily d
  JOIN daily earlier USING (utm_source, utm_medium, utm_campaign)
  WHERE d.date - earlier.date BETWEEN 1 AND 28
  GROUP BY ALL
  HAVING count(*) >= 7
)
WHERE usual_cents > 0 AND cost * 100 > 5 * usual_cents
