-- Each subscriber's ten best further channels, with every channel scored for every user.
-- uses: user_channels
WITH sizes AS (
    SELECT channel, count(*) AS subscribers FROM user_channels GROUP BY channel
),
rules AS (
    SELECT a.channel AS premise, b.channel, 1 + (count(*) - 1) / (subscribers + 5) AS score
    FROM user_channels a
    JOIN user_channels b USING (user_id)
    JOIN sizes ON sizes.channel = a.channel
    GROUP BY a.channel, b.channel, subscribers
    HAVING count(*) > 1
),
scores AS (
    SELECT user_id, rules.channel, score FROM user_channels JOIN rules ON premise = user_channels.channel
    UNION ALL
    SELECT user_id, channel, subscribers / (subscribers + 1) FROM (SELECT DISTINCT user_id FROM user_channels), sizes
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY max(score) DESC, channel)::INT AS suggestion_rank,
    channel,
    max(score) AS score
FROM scores
ANTI JOIN user_channels USING (user_id, channel)
GROUP BY user_id, channel
QUALIFY suggestion_rank <= 10
