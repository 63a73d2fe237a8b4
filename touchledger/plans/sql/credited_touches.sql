-- The touches that each of the three models credits.
-- uses: touches
SELECT *, weight AS credit_conversions, weight * amount AS credit_revenue
FROM (
  SELECT * REPLACE (1::DOUBLE AS weight), 'first_touch' AS model
  FROM touches WHERE touch_order = 1
  UNION ALL
  SELECT * REPLACE (1::DOUBLE AS weight), 'last_touch'
  FROM touches WHERE touch_order = total_touches
  UNION ALL
  SELECT *, 'position_based' FROM touches
)
