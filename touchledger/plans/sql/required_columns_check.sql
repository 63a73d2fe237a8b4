-- uses: spend_file_lines
SELECT file_name, unnest(list_filter(
  ['date', 'utm_source', 'utm_medium', 'utm_campaign', 'cost'],
  lambda name: NOT list_contains(fields, name)
)) AS missing_column
FROM spend_file_lines
WHERE line_no = 1
