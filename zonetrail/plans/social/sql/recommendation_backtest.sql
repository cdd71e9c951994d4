-- Recommended pairs per zone, and how many wrote to each other in the new delivery.
-- uses: recommended_pairs, typed_rows
WITH later AS (
    SELECT least(user_id, message_to) AS user_left, greatest(user_id, message_to) AS user_right,
        count(DISTINCT user_id) AS senders
    FROM typed_rows
    WHERE is_new AND event_type = 'message'
    GROUP BY ALL
)
SELECT
    zone_id,
    count(*) AS recommended,
    count(senders) AS contacted,
    count(*) FILTER (senders = 2) AS both_ways,
    count(senders) / count(*) AS contact_rate
FROM recommended_pairs
LEFT JOIN later USING (user_left, user_right)
GROUP BY zone_id
