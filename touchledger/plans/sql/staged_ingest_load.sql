-- uses: canonical_events, export_lines
SELECT date, @field(source) AS utm_source, utm_medium, @field(campaign) AS utm_campaign,
  count(moment) AS events, count(*) FILTER (event_type <> 'page_view') AS conversions,
  min_by(md5(concat_ws('|', user_id, strftime(moment, '%Y-%m-%d %H:%M:%S'), campaign)), moment)
    AS first_event_id,
  count(amount) AS spend_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS cost
FROM (
  SELECT TIMESTAMP '2021-02-01' + to_minutes(5 * (row_number() OVER (ORDER BY event_ts) - 1))
      AS moment,
    moment::DATE AS date, utm_source AS source, utm_medium, utm_campaign AS campaign,
    user_id, event_type
  FROM canonical_events
  UNION ALL BY NAME
  SELECT regexp_replace(spend_date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2') AS written_day,
    @day(written_day) AS date, utm_source AS source, utm_medium, utm_campaign AS campaign,
    coalesce(round(@number(acquisition_cost), 2), 0) AS amount
  FROM spend_export
  JOIN export_lines USING (line_no)
  WHERE export_name = 'spend_export' AND date IS NOT NULL
)
GROUP BY 1, 2, 3, 4
