-- Each sender's latest message before and after the new delivery.
-- uses: zoned_states
SELECT with_new, user_id, message_id, event_time, lat, lon, zone_id, city, local_time
FROM zoned_states
WHERE event_type = 'message' AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY with_new, user_id
    ORDER BY event_time DESC NULLS LAST, message_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC
) = 1
