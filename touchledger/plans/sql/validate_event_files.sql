-- uses: feed_lines
SELECT *, missing_ids + repeated_ids + bad_revenue = 0 AS loadable
FROM (
  SELECT file_name, count(*) AS lines, count(*) - count(event_id) AS missing_ids,
    count(event_id) - count(DISTINCT event_id) AS repeated_ids,
    count(event_ts) - count(@time(event_ts)) AS bad_times,
    count(revenue) - count(@number(revenue)) AS bad_revenue
  FROM feed_lines
  GROUP BY ALL
)
