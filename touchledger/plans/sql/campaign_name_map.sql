-- uses: export_lines
SELECT *, count(*) OVER (PARTITION BY utm_campaign) AS spellings
FROM (
  SELECT raw_name, utm_campaign,
    count(*) FILTER (export_name = 'campaign_export') AS campaign_lines,
    count(*) FILTER (export_name = 'spend_export') AS spend_lines
  FROM export_lines
  GROUP BY ALL
)
