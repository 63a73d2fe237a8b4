-- uses: merged_events
WITH web_events AS (FROM merged_events)
SELECT * FROM @query(sessions)
