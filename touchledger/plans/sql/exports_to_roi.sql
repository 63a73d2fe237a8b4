-- uses: reloaded_events, reloaded_spend
WITH web_events AS (FROM reloaded_events), ad_spend AS (FROM reloaded_spend)
SELECT * FROM @query(channel_roi)
