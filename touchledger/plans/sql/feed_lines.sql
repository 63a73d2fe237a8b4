-- The event feed with its missing markers as nulls.
SELECT line_no, file_name, received_at,
  @field(event_id) AS event_id, @field(user_id) AS user_id, @field(event_ts) AS event_ts,
  @field(event_type) AS event_type, @field(utm_source) AS utm_source,
  @field(utm_medium) AS utm_medium, @field(utm_campaign) AS utm_campaign,
  @field(referrer) AS referrer, @field(page_url) AS page_url, @field(revenue) AS revenue
FROM event_feed
