-- The zone of every position by the old formula, which took degrees for radians.
-- uses: history, usable_zones
SELECT p.lat, p.lon, zone_id AS legacy_zone_id
FROM (SELECT DISTINCT lat, lon FROM history WHERE lat IS NOT NULL) p, usable_zones z
QUALIFY row_number() OVER (
    PARTITION BY p.lat, p.lon
    ORDER BY sin((z.lat - p.lat) / 2) ^ 2 + cos(z.lat) * cos(p.lat) * sin((z.lng - p.lon) / 2) ^ 2, zone_id
) = 1
