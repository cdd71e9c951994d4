-- The zone mart after the new delivery, compared with the one before.
-- uses: activity_mart_states, zone_activity_mart
SELECT
    n.*,
    if(o.zone_id IS NULL, 'inserted', if(n IS DISTINCT FROM o, 'updated', 'unchanged')) AS change_type
FROM (SELECT * EXCLUDE (with_new) FROM activity_mart_states WHERE with_new) n
LEFT JOIN zone_activity_mart o ON o.month = n.month AND o.week = n.week AND o.zone_id = n.zone_id
