-- Zones passed on from users with a position to their contacts, hop by hop.
-- uses: message_users, last_position, contacts_symmetric
WITH RECURSIVE placed (user_id, zone_id, hops) USING KEY (user_id) AS (
    SELECT user_id, zone_id, 0 FROM last_position WHERE zone_id IS NOT NULL
    UNION ALL
    SELECT user_b, first(zone_id ORDER BY votes DESC, zone_id), min(hops) + 1
    FROM (
        SELECT user_b, zone_id, hops, count(*) AS votes
        FROM placed
        JOIN contacts_symmetric ON user_a = user_id
        WHERE user_b NOT IN (SELECT user_id FROM recurring.placed)
        GROUP BY ALL
    )
    GROUP BY user_b
)
SELECT * FROM message_users LEFT JOIN placed USING (user_id)
