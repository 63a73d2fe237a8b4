-- uses: export_lines
SELECT channel, utm_medium, utm_source, alias_of IS NOT NULL AS known,
  count(*) FILTER (export_name = 'campaign_export') AS campaign_lines,
  count(*) FILTER (export_name = 'spend_export') AS spend_lines
FROM export_lines
GROUP BY ALL
