-- The ten channels with most subscribers in each zone.
-- uses: zoned_history
WITH joined AS (
    SELECT zone_id, channel, user_id, count(DISTINCT user_id) OVER (PARTITION BY zone_id) AS zone_users
    FROM zoned_history
    WHERE event_type = 'subscription' AND channel IS NOT NULL AND user_id IS NOT NULL AND lat IS NOT NULL
)
SELECT
    zone_id,
    row_number() OVER (PARTITION BY zone_id ORDER BY count(DISTINCT user_id) DESC, channel)::INT AS channel_rank,
    channel,
    count(DISTINCT user_id) AS subscribers,
    count(DISTINCT user_id) / zone_users AS share
FROM joined
GROUP BY zone_id, channel, zone_users
QUALIFY channel_rank <= 10
