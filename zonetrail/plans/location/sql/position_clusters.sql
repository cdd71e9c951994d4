-- Density-based clusters of users' last positions.
-- uses: last_position, pairs_within_km
WITH RECURSIVE neighbours AS (
    SELECT user_left AS user_id, user_right AS other FROM pairs_within_km
    UNION ALL
    SELECT user_right, user_left FROM pairs_within_km
),
core AS (
    SELECT user_id FROM neighbours GROUP BY user_id HAVING count(*) >= 4
),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM core
    UNION
    SELECT other, origin FROM reached JOIN core USING (user_id) JOIN neighbours USING (user_id)
)
SELECT
    user_id,
    CASE WHEN user_id IN (FROM core) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
    min(origin) AS cluster_id
FROM last_position
LEFT JOIN reached USING (user_id)
WHERE lat IS NOT NULL
GROUP BY user_id
