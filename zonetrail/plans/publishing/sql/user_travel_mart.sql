-- The user mart.
-- uses: travel_mart_states
SELECT * EXCLUDE (with_new) FROM travel_mart_states WHERE NOT with_new
