-- The pairs of users within a kilometre, before and after the new delivery.
-- uses: latest_message_states
SELECT
    a.with_new,
    a.user_id AS user_left,
    b.user_id AS user_right,
    2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )) AS distance_km,
    a.zone_id,
    a.local_time
FROM latest_message_states a
JOIN latest_message_states b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
WHERE a.with_new = b.with_new AND a.user_id < b.user_id AND distance_km < 1
