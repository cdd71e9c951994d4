-- The first version of each message id, and all messages without an id.
-- uses: history
SELECT
    message_id, user_id, message_to, event_time, lat, lon, load_date,
    if(message_id IS NULL, 1, count(*) OVER (PARTITION BY message_id)) AS copies
FROM history
WHERE event_type = 'message' AND user_id IS NOT NULL
QUALIFY message_id IS NULL
    OR row_number() OVER (PARTITION BY message_id ORDER BY event_time, load_date, user_id, message_to, lat, lon) = 1
