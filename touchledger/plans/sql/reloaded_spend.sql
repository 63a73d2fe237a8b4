-- The canonical spend as a load finds it, which takes some values for missing markers.
-- uses: canonical_spend
SELECT date AS spend_date, @field(utm_source) AS utm_source, utm_medium,
  @field(utm_campaign) AS utm_campaign, cost
FROM canonical_spend
