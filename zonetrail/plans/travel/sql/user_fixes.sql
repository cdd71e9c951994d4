-- Each user's distinct times and positions, numbered in order.
-- uses: counted_events
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, lat, lon) AS fix_no
FROM (SELECT DISTINCT user_id, event_time, lat, lon, zone_id FROM counted_events WHERE user_id IS NOT NULL)
