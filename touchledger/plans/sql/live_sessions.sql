-- uses: tracked_visits
SELECT event_id AS entry_event_id, user_id, session_start, session_end,
  utm_source AS entry_source, utm_medium AS entry_medium, utm_campaign AS entry_campaign, events
FROM tracked_visits
