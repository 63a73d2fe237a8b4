SELECT *, rows_before - dropped_missing - dropped_unreadable AS rows_after
FROM (
  SELECT 'campaign_export' AS export_name, count(*) AS rows_before,
    count(*) FILTER (@field(customer_id) IS NULL) AS dropped_missing, 0 AS dropped_unreadable
  FROM campaign_export
  UNION ALL
  SELECT 'spend_export', count(*), count(*) FILTER (@field(spend_date) IS NULL),
    count(@field(spend_date)) FILTER (@day(spend_date) IS NULL)
  FROM spend_export
)
