-- Dated events without a position, with the actor's last position of the 24 hours before.
-- uses: zoned_history, counted_events
WITH known AS (
    SELECT user_id, event_time, {'source_time': event_time, 'lat': lat, 'lon': lon, 'zone_id': zone_id} AS source
    FROM counted_events
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY lat DESC, lon DESC) = 1
)
SELECT
    e.user_id, e.event_type, e.message_id, e.event_time,
    unnest(if(k.event_time >= e.event_time - INTERVAL 24 HOUR, k.source, NULL))
FROM (SELECT * FROM zoned_history WHERE lat IS NULL AND user_id IS NOT NULL AND event_time IS NOT NULL) e
ASOF LEFT JOIN known k ON k.user_id = e.user_id AND k.event_time <= e.event_time
