-- The recommendation mart without its processing time.
-- uses: recommendation_states
SELECT user_left, user_right, zone_id, local_time FROM recommendation_states WHERE NOT with_new
