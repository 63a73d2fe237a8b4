-- uses: spend_file_lines, required_columns_check
SELECT *,
  CASE WHEN regexp_full_match(
    raw_text,
    ' *(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})'
      || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *'
  ) THEN try_strptime(trim(raw_text)[:10], ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y', '%d.%m.%Y'])::DATE
    + coalesce(TRY_CAST(trim(raw_text)[12:] AS TIME), TIME '00:00') END AS repaired_ts
FROM (
  SELECT 'spend_export' AS table_name, NULL AS file_name, line_no, spend_date AS raw_text
  FROM spend_export WHERE @day(spend_date) IS NULL
  UNION ALL
  SELECT 'event_feed', file_name, line_no, event_ts FROM event_feed WHERE @time(event_ts) IS NULL
  UNION ALL
  SELECT 'spend_files', file_name, row_number() OVER (PARTITION BY file_name ORDER BY r.line_no),
    r.fields[list_position(h.fields, 'date')] AS written_day
  FROM spend_file_lines r
  JOIN spend_file_lines h USING (file_name)
  ANTI JOIN required_columns_check USING (file_name)
  WHERE r.line_no > 1 AND h.line_no = 1
  QUALIFY @day(written_day) IS NULL
)
WHERE @field(raw_text) IS NOT NULL
