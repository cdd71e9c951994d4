-- One membership per channel and user.
-- uses: history
SELECT channel, user_id, min(event_time) AS first_subscribed, count(*) AS subscription_count
FROM history
WHERE event_type = 'subscription' AND channel IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
