-- Distances along each user's fixes.
-- uses: user_fixes, user_hops
WITH measured AS (
    SELECT
        f.user_id,
        f.zone_id,
        coalesce(h.distance_km, 0) AS hop_km,
        2 * 6371 * asin(sqrt(
            sin(radians(f.lat - o.lat) / 2) ^ 2
            + cos(radians(o.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - o.lon) / 2) ^ 2
        )) AS from_origin_km
    FROM user_fixes f
    JOIN user_fixes o ON o.user_id = f.user_id AND o.fix_no = 1
    LEFT JOIN user_hops h ON h.user_id = f.user_id AND h.fix_no = f.fix_no
)
SELECT
    user_id,
    count(*) AS fix_count,
    count(DISTINCT zone_id) AS zone_count,
    sum(hop_km) AS path_km,
    max(hop_km) AS longest_hop_km,
    max(from_origin_km) AS reach_km
FROM measured
GROUP BY user_id
