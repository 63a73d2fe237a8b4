WITH all_lines AS (FROM event_feed), all_files AS (FROM spend_files)
(
  WITH event_feed AS (FROM all_lines WHERE received_at < '2021-05-05'),
    spend_files AS (FROM all_files WHERE received_at < '2021-05-05')
  SELECT 1 AS refresh_run, * FROM @query(refreshed_cells)
)
UNION ALL
(
  WITH event_feed AS (FROM all_lines WHERE received_at < '2021-05-12'),
    spend_files AS (FROM all_files WHERE received_at < '2021-05-12')
  SELECT 2, * FROM @query(refreshed_cells)
)
UNION ALL
SELECT 3, * FROM @query(refreshed_cells)
