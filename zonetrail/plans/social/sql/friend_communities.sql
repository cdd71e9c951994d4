-- The labels after ten steps of label propagation among friends.
-- uses: friendships
WITH RECURSIVE voters AS (
    SELECT user_id, friend FROM friendships UNION SELECT user_id, user_id FROM friendships
),
steps (step, user_id, label) AS (
    SELECT DISTINCT 0, user_id, user_id FROM friendships
    UNION ALL
    SELECT step + 1, user_id, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT step, v.user_id, label, count(*) AS votes
        FROM steps s
        JOIN voters v ON v.friend = s.user_id
        WHERE step < 10
        GROUP BY ALL
    )
    GROUP BY step, user_id
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM steps WHERE step = 10
