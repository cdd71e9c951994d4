-- Every located event with its zone.
-- uses: zoned_history
SELECT event_type, message_id, user_id, event_time, event_date, lat, lon, zone_id, city, distance_km, local_time
FROM zoned_history
WHERE lat IS NOT NULL
