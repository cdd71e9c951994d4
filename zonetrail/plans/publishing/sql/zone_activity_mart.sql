-- The zone mart.
-- uses: activity_mart_states
SELECT * EXCLUDE (with_new) FROM activity_mart_states WHERE NOT with_new
