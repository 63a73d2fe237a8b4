-- The latest acceptable line of each event, typed, with the history of its deliveries.
-- uses: feed_lines
SELECT event_id, user_id, @time(event_ts) AS event_ts, event_type,
  utm_source, utm_medium, utm_campaign, referrer, page_url,
  round(@number(revenue), 2)::DECIMAL(18, 2) AS revenue,
  count(*) OVER versions AS deliveries, min(received_at) OVER versions AS first_received_at
FROM feed_lines f
WHERE event_id IS NOT NULL AND (f.revenue IS NULL OR @number(f.revenue) IS NOT NULL)
WINDOW versions AS (PARTITION BY event_id)
QUALIFY line_no = max(line_no) OVER versions
