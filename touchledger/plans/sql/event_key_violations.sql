-- uses: feed_lines
SELECT event_id, if(event_id IS NULL, 'missing', 'repeated') AS violation, count(*) AS lines,
  count(DISTINCT [
    user_id, event_ts, event_type, utm_source, utm_medium, utm_campaign, referrer, page_url, revenue
  ]) AS versions,
  min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM feed_lines
GROUP BY event_id
HAVING event_id IS NULL OR count(*) > 1
