-- uses: tracked_visits
SELECT utm_source, utm_medium, utm_campaign, count(*) AS users, count(signup) AS signed_up,
  count(purchase) AS purchased, count(*) FILTER (purchase >= signup) AS purchased_after_signup,
  signed_up / users AS signup_rate, purchased_after_signup / nullif(signed_up, 0) AS close_rate
FROM tracked_visits
JOIN (
  SELECT user_id, min(event_ts) FILTER (event_type = 'signup') AS signup,
    max(event_ts) FILTER (event_type = 'purchase') AS purchase
  FROM web_events
  GROUP BY ALL
) USING (user_id)
WHERE session_num = 1
GROUP BY utm_source, utm_medium, utm_campaign
