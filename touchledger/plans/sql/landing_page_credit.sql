-- uses: tracked_visits, touches
SELECT regexp_extract(page_url, '^[^?#]*') AS landing_page,
  if(referrer LIKE '%://%', lower(regexp_extract(referrer, '://([^/:?#]*)', 1)), NULL)
    AS referrer_host,
  count(DISTINCT event_id) AS sessions, coalesce(sum(weight), 0) AS credit_conversions,
  coalesce(sum(weight * amount), 0) AS credit_revenue
FROM tracked_visits
LEFT JOIN touches USING (user_id, session_id)
GROUP BY ALL
