-- The ROI table of a full build from all deliveries, with each cell's credit counted once.
-- uses: merged_events, restated_spend
WITH web_events AS (FROM merged_events),
  ad_spend AS (SELECT * RENAME (date AS spend_date) FROM restated_spend)
SELECT date, utm_source, utm_medium, utm_campaign, max(conversions) AS conversions,
  max(customers) AS customers, max(revenue) AS revenue, count(*) AS roi_rows,
  sum(cost)::DECIMAL(28, 2) AS cost
FROM @query(channel_roi)
GROUP BY ALL
