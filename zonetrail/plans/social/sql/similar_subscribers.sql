-- All users with three or more channels whose Jaccard similarity is at least one half.
-- uses: user_channels
WITH members AS (
    SELECT channel, user_id, count(*) OVER (PARTITION BY user_id) AS size FROM user_channels QUALIFY size >= 3
)
SELECT
    a.user_id AS user_left,
    b.user_id AS user_right,
    count(*) AS shared_channels,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a
JOIN members b ON a.channel = b.channel AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
