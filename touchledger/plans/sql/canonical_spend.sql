-- uses: export_bookings
SELECT date, utm_source, utm_medium, utm_campaign, cost FROM export_bookings
