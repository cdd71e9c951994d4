-- Everyone who has sent or received a message.
-- uses: history
SELECT DISTINCT user_id
FROM (SELECT unnest([user_id, message_to]) AS user_id FROM history WHERE event_type = 'message')
WHERE user_id IS NOT NULL
