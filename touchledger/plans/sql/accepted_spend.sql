-- The typed records of the complete spend files, but for those with an unreadable cost.
-- uses: spend_file_lines, required_columns_check
SELECT @day(written_day) AS date, @field(source) AS utm_source, @field(medium) AS utm_medium,
  @field(campaign) AS utm_campaign, round(@number(amount), 2)::DECIMAL(18, 2) AS cost,
  file_name, received_at
FROM (
  SELECT file_name, r.received_at,
    r.fields[list_position(h.fields, 'date')] AS written_day,
    r.fields[list_position(h.fields, 'utm_source')] AS source,
    r.fields[list_position(h.fields, 'utm_medium')] AS medium,
    r.fields[list_position(h.fields, 'utm_campaign')] AS campaign,
    r.fields[list_position(h.fields, 'cost')] AS amount
  FROM spend_file_lines r
  JOIN spend_file_lines h USING (file_name)
  WHERE r.line_no > 1 AND h.line_no = 1
)
ANTI JOIN required_columns_check USING (file_name)
WHERE @field(amount) IS NULL OR cost IS NOT NULL
