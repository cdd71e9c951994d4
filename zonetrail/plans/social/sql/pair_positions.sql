-- The recommended pairs with both users' last positions.
-- uses: recommendation_states, last_position
SELECT
    user_left, user_right,
    a.lat AS left_lat, a.lon AS left_lon, a.event_time AS left_event_time,
    b.lat AS right_lat, b.lon AS right_lon, b.event_time AS right_event_time,
    distance_km, shared_channels
FROM recommendation_states
JOIN last_position a ON a.user_id = user_left
JOIN last_position b ON b.user_id = user_right
WHERE NOT with_new
