-- uses: mart_counts
SELECT table_name,
  if(table_name IN ('sessions', 'conversions', 'touchpoints'), 1, 2) AS built_in_run, row_count
FROM mart_counts
WHERE NOT starts_with(table_name, 'v_')
