-- The users in each zone at the end of every day.
-- uses: counted_events, usable_zones
WITH day_ends AS (
    SELECT user_id, event_date, last(zone_id ORDER BY event_time, message_id NULLS FIRST, zone_id) AS zone_id
    FROM counted_events
    WHERE event_type = 'message' AND user_id IS NOT NULL
    GROUP BY user_id, event_date
),
days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM day_ends
),
whereabouts AS (
    SELECT u.event_date, zone_id AS today, lag(zone_id) OVER (PARTITION BY u.user_id ORDER BY u.event_date) AS yesterday
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM day_ends), days) u
    ASOF JOIN day_ends e ON e.user_id = u.user_id AND e.event_date <= u.event_date
)
SELECT
    zone_id,
    event_date,
    count(*) FILTER (today = zone_id) AS population,
    count(*) FILTER (today = zone_id AND yesterday IS DISTINCT FROM zone_id) AS arrivals,
    count(*) FILTER (today != zone_id AND yesterday = zone_id) AS departures
FROM usable_zones, whereabouts
GROUP BY ALL
