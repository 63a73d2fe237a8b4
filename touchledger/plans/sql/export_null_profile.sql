SELECT export_name, column_name, count(line_no) AS lines,
  count(line_no) - count(text) AS null_values,
  count(text) - count(@field(text)) AS marker_values,
  count(@field(text)) AS filled_values,
  count(DISTINCT @field(text)) AS distinct_values
FROM (
  SELECT *
  FROM (FROM (SELECT 'campaign_export' AS export_name) LEFT JOIN campaign_export ON true)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (export_name, line_no))))
  UNION ALL
  SELECT *
  FROM (FROM (SELECT 'spend_export' AS export_name) LEFT JOIN spend_export ON true)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (export_name, line_no))))
)
GROUP BY ALL
