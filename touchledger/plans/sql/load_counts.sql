-- uses: loaded_events, loaded_spend
SELECT *, rows_read - rows_loaded AS rows_rejected
FROM (
  SELECT 'raw_web_events' AS table_name, count(*) AS rows_read,
    (SELECT count(*) FROM loaded_events) AS rows_loaded
  FROM event_feed
  UNION ALL
  SELECT 'ad_spend', count(*), (SELECT count(*) FROM loaded_spend)
  FROM spend_file_lines
  WHERE line_no > 1
)
