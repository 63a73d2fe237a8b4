-- The lines of the spend export that have a readable day.
-- uses: export_lines
SELECT @day(spend_date) AS date, utm_source, utm_medium, utm_campaign,
  coalesce(round(@number(acquisition_cost), 2), 0)::DECIMAL(18, 2) AS cost,
  duration, click_count, conversion_rate
FROM spend_export
JOIN export_lines USING (line_no)
WHERE export_name = 'spend_export' AND date IS NOT NULL
