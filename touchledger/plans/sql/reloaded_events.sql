-- The canonical events as a load finds them, which takes some values for missing markers.
-- uses: canonical_events
SELECT * REPLACE (@field(utm_source) AS utm_source, @field(utm_campaign) AS utm_campaign)
FROM canonical_events
