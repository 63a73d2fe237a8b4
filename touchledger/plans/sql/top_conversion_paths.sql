-- uses: touches
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank, path,
  count(*) AS conversions, sum(amount)::DECIMAL(28, 2) AS revenue
FROM (
  SELECT conversion_id, amount, string_agg(source, ' > ' ORDER BY touch_order) AS path
  FROM (
    SELECT *, coalesce(utm_source, '(none)') AS source
    FROM touches
    QUALIFY source
      IS DISTINCT FROM lag(source) OVER (PARTITION BY conversion_id ORDER BY touch_order)
  )
  GROUP BY ALL
)
GROUP BY path
QUALIFY path_rank <= 100
