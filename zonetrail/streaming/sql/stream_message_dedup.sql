-- The distinct dated messages with an id.
-- uses: messages_clean
SELECT DISTINCT message_id, user_id, message_to, event_time
FROM messages_clean
WHERE message_id IS NOT NULL AND event_time IS NOT NULL
