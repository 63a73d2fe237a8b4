-- uses: accepted_spend
SELECT date, utm_source, utm_medium, utm_campaign, cost FROM accepted_spend
