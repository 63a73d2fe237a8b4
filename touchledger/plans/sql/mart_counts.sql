-- uses: sessions, conversions, touches, credited_touches, channel_roi
SELECT 'sessions' AS table_name, count(*) AS row_count FROM sessions
UNION ALL SELECT 'conversions', count(*) FROM conversions
UNION ALL SELECT 'touchpoints', count(*) FROM touches
UNION ALL SELECT 'attribution_first_touch', count(DISTINCT conversion_id) FROM touches
UNION ALL SELECT 'attribution_last_touch', count(DISTINCT conversion_id) FROM touches
UNION ALL SELECT 'attribution_position', count(*) FROM touches
UNION ALL SELECT 'channel_roi', count(*) FROM channel_roi
UNION ALL SELECT 'v_attribution', count(*) FROM credited_touches
UNION ALL SELECT 'v_roi', count(*) FROM channel_roi
