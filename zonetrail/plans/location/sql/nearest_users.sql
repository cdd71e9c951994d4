-- Each user's five nearest other users.
-- uses: last_position
WITH measured AS (
    SELECT
        a.user_id,
        b.user_id AS neighbour_id,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS distance_km
    FROM last_position a
    JOIN last_position b ON a.user_id != b.user_id
    WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY distance_km, neighbour_id)::INT AS neighbour_rank,
    neighbour_id,
    distance_km
FROM measured
QUALIFY neighbour_rank <= 5
