-- Until they are compacted, updated events are stored twice.
-- uses: merged_events
SELECT 'raw.raw_web_events' AS table_name,
  count(*) + count(*) FILTER (outcome = 'updated') AS rows_before, count(*) AS rows_after
FROM merged_events
HAVING bool_or(outcome <> 'unchanged')
