-- Strangers with at least two friends in common.
-- uses: friendships, contacts_symmetric, last_position
WITH pairs AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS mutual_friends
    FROM friendships a
    JOIN friendships b ON a.friend = b.friend AND a.user_id < b.user_id
    ANTI JOIN contacts_symmetric ON user_a = a.user_id AND user_b = b.user_id
    GROUP BY ALL
    HAVING mutual_friends >= 2
)
SELECT
    pairs.*,
    2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )) AS distance_km
FROM pairs
LEFT JOIN last_position a ON a.user_id = user_left
LEFT JOIN last_position b ON b.user_id = user_right
