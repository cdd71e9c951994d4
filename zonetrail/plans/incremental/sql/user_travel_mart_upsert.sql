-- The user mart after the new delivery, compared with the one before.
-- uses: travel_mart_states, user_travel_mart
SELECT
    n.*,
    if(o.user_id IS NULL, 'inserted', if(n IS DISTINCT FROM o, 'updated', 'unchanged')) AS change_type
FROM (SELECT * EXCLUDE (with_new) FROM travel_mart_states WHERE with_new) n
LEFT JOIN user_travel_mart o ON o.user_id = n.user_id
