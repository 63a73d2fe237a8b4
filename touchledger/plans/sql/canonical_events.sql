-- uses: export_lines
SELECT md5(concat_ws('|', customer_id, strftime(moment, '%Y-%m-%d %H:%M:%S'), utm_campaign))
    AS event_id,
  customer_id AS user_id, moment AS event_ts,
  if(flag IN ('true', 'yes', 'y') OR @number(flag) = 1, 'purchase',
    if(greatest(@number(email_opens), @number(email_clicks)) > 0, 'signup', 'page_view'))
    AS event_type,
  utm_source, utm_medium, utm_campaign,
  NULL::VARCHAR AS referrer, NULL::VARCHAR AS page_url, NULL::DECIMAL(18, 2) AS revenue
FROM (
  SELECT *, @folded(conversion_flag) AS flag,
    TIMESTAMP '2021-01-01' + to_minutes(7 * (row_number() OVER (ORDER BY customer_id, line_no) - 1))
      AS moment
  FROM campaign_export
  JOIN export_lines USING (line_no)
  WHERE export_name = 'campaign_export' AND @field(customer_id) IS NOT NULL
)
