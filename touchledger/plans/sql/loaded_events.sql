-- uses: delivered_events
SELECT * EXCLUDE (deliveries, first_received_at) FROM delivered_events
