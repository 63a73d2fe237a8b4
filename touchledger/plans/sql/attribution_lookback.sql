-- uses: touches
SELECT conversion_id, place AS touch_order, kept AS total_touches,
  utm_source, utm_medium, utm_campaign, share AS weight, share * amount AS credit_revenue
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY conversion_id ORDER BY touch_order) AS place,
    count(*) OVER (PARTITION BY conversion_id) AS kept,
    if(kept < 3, 1 / kept, if(place IN (1, kept), 0.4, 0.2 / (kept - 2))) AS share
  FROM touches
  WHERE session_start >= conversion_ts - INTERVAL 720 HOUR
)
