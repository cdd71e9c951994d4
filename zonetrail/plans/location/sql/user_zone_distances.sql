-- Every zone ranked by its distance from each user.
-- uses: last_position, usable_zones
SELECT
    user_id,
    z.zone_id,
    2 * 6371 * asin(sqrt(
        sin(radians(z.lat - u.lat) / 2) ^ 2
        + cos(radians(u.lat)) * cos(radians(z.lat)) * sin(radians(z.lng - u.lon) / 2) ^ 2
    )) AS distance_km,
    row_number() OVER (PARTITION BY user_id ORDER BY distance_km, z.zone_id)::INT AS zone_rank
FROM last_position u, usable_zones z
WHERE u.lat IS NOT NULL
