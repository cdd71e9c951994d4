-- The messages between every two users, seen from both sides.
-- uses: messages_clean
SELECT
    user_a,
    user_b,
    count(*) FILTER (outgoing) AS sent,
    count(*) FILTER (NOT outgoing) AS received,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM (
    SELECT user_id AS user_a, message_to AS user_b, true AS outgoing, event_time FROM messages_clean
    UNION ALL
    SELECT message_to, user_id, false, event_time FROM messages_clean
)
WHERE user_a IS NOT NULL AND user_b IS NOT NULL
GROUP BY ALL
