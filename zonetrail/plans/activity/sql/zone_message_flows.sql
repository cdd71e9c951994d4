-- Messages by the sender's zone and the zone from which the recipient had last written.
-- uses: counted_events
WITH messages AS (
    SELECT * FROM counted_events WHERE event_type = 'message'
),
whereabouts AS (
    SELECT user_id, event_time, last(zone_id ORDER BY message_id NULLS FIRST, zone_id) AS zone_id
    FROM messages
    GROUP BY user_id, event_time
)
SELECT
    m.zone_id AS from_zone_id,
    w.zone_id AS to_zone_id,
    count(*) AS messages,
    count(DISTINCT m.user_id) AS senders,
    count(DISTINCT m.message_to) AS recipients
FROM messages m
ASOF LEFT JOIN whereabouts w ON w.user_id = m.message_to AND w.event_time <= m.event_time
WHERE m.user_id != m.message_to
GROUP BY ALL
