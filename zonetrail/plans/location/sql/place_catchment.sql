-- The users within a kilometre of each place.
-- uses: last_position, zone_lists
WITH measured AS (
    SELECT
        p.zone_id AS place_id,
        user_id,
        2 * 6371 * asin(sqrt(
            sin(radians(u.lat - p.lat) / 2) ^ 2
            + cos(radians(p.lat)) * cos(radians(u.lat)) * sin(radians(u.lon - p.lng) / 2) ^ 2
        )) AS km
    FROM zone_lists p
    LEFT JOIN last_position u ON u.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
    WHERE p.usable AND p.source = 'geo_places'
)
SELECT
    place_id,
    count(*) FILTER (km < 1) AS user_count,
    avg(km) FILTER (km < 1) AS mean_km,
    first(user_id ORDER BY km, user_id) FILTER (km < 1) AS closest_user
FROM measured
GROUP BY place_id
