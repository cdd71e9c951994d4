-- Each channel's five most similar channels.
-- uses: user_channels
WITH members AS (
    SELECT channel, user_id, count(*) OVER (PARTITION BY channel) AS size FROM user_channels
),
compared AS (
    SELECT a.channel, b.channel AS related_channel, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a
    JOIN members b ON a.user_id = b.user_id AND a.channel != b.channel
    GROUP BY a.channel, b.channel, a.size, b.size
)
SELECT
    channel,
    row_number() OVER (
        PARTITION BY channel ORDER BY jaccard DESC, shared_users DESC, related_channel
    )::INT AS related_rank,
    related_channel,
    shared_users,
    jaccard
FROM compared
QUALIFY related_rank <= 5
