-- Every located message with its nearest place.
-- uses: history, zone_lists
WITH messages AS (
    SELECT message_id, user_id, event_time, lat, lon FROM history WHERE event_type = 'message' AND lat IS NOT NULL
),
nearest AS (
    SELECT
        m.lat, m.lon, zone_id AS place_id, city AS place_name,
        2 * 6371 * asin(sqrt(
            sin(radians(p.lat - m.lat) / 2) ^ 2
            + cos(radians(m.lat)) * cos(radians(p.lat)) * sin(radians(p.lng - m.lon) / 2) ^ 2
        )) AS distance_km
    FROM (SELECT DISTINCT lat, lon FROM messages) m
    JOIN zone_lists p ON p.usable AND p.source = 'geo_places'
    QUALIFY row_number() OVER (PARTITION BY m.lat, m.lon ORDER BY distance_km, place_id) = 1
)
SELECT * FROM messages LEFT JOIN nearest USING (lat, lon)
