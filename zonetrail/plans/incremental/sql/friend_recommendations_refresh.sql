-- The pairs recommended before or after the new delivery.
-- uses: recommendation_states
SELECT
    user_left,
    user_right,
    CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(with_new) THEN 'added' ELSE 'removed' END AS change_type,
    last(zone_id ORDER BY with_new) AS zone_id,
    last(local_time ORDER BY with_new) AS local_time
FROM recommendation_states
GROUP BY user_left, user_right
