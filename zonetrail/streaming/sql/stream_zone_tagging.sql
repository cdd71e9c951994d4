-- Every located event with its zone and local time.
-- uses: zoned_history
SELECT event_type, message_id, user_id, event_time, load_date, zone_id, distance_km, local_time
FROM zoned_history
WHERE lat IS NOT NULL
