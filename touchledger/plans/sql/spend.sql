-- The stored spend, with its day under the name that results use.
SELECT spend_date AS date, utm_source, utm_medium, utm_campaign, cost FROM ad_spend
