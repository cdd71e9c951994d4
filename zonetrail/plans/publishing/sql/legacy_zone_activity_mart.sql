-- The zone mart under the old rules.
-- uses: history, legacy_position_zones
WITH messages AS (
    SELECT
        event_type,
        legacy_zone_id AS zone_id,
        month(own_time)::INT AS month,
        weekofyear(own_time)::INT AS week,
        row_number() OVER (
            PARTITION BY user_id ORDER BY own_time NULLS FIRST, message_id NULLS FIRST, legacy_zone_id NULLS FIRST
        ) = 1 AS registers
    FROM history
    LEFT JOIN legacy_position_zones USING (lat, lon)
    WHERE event_type = 'message'
    QUALIFY own_time IS NOT NULL AND legacy_zone_id IS NOT NULL
)
SELECT DISTINCT
    month, week, zone_id,
    count(*) FILTER (event_type = 'message') OVER w AS week_message,
    count(*) FILTER (event_type = 'reaction') OVER w AS week_reaction,
    count(*) FILTER (event_type = 'subscription') OVER w AS week_subscription,
    count(*) FILTER (registers) OVER w AS week_user,
    count(*) FILTER (event_type = 'message') OVER m AS month_message,
    count(*) FILTER (event_type = 'reaction') OVER m AS month_reaction,
    count(*) FILTER (event_type = 'subscription') OVER m AS month_subscription,
    count(*) FILTER (registers) OVER m AS month_user
FROM messages
WINDOW w AS (PARTITION BY zone_id, week), m AS (PARTITION BY zone_id, month)
