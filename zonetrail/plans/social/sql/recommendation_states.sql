-- The recommended pairs before and after the new delivery.
-- uses: close_pair_states, zoned_states
WITH members AS (
    SELECT DISTINCT with_new, user_id, channel FROM zoned_states WHERE event_type = 'subscription'
),
written AS (
    SELECT with_new, least(user_id, message_to) AS user_left, greatest(user_id, message_to) AS user_right
    FROM zoned_states
    WHERE event_type = 'message'
)
SELECT p.*, count(*) AS shared_channels
FROM (FROM close_pair_states ANTI JOIN written USING (with_new, user_left, user_right)) p
JOIN members a ON a.with_new = p.with_new AND a.user_id = user_left
JOIN members b ON b.with_new = p.with_new AND b.user_id = user_right AND b.channel = a.channel
GROUP BY ALL
