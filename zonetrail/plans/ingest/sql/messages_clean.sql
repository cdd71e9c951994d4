-- Every message with a sender.
-- uses: history
SELECT message_id, user_id, message_to, event_time, lat, lon
FROM history
WHERE event_type = 'message' AND user_id IS NOT NULL
