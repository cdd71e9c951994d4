-- The nearest zone of every position that occurs, in both editions of the zone list.
-- uses: typed_rows, zone_lists
SELECT
    p.lat, p.lon, source, zone_id, city, timezone, listed_timezone,
    2 * 6371 * asin(sqrt(
        sin(radians(z.lat - p.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(z.lat)) * sin(radians(z.lng - p.lon) / 2) ^ 2
    )) AS distance_km
FROM (SELECT DISTINCT lat, lon FROM typed_rows WHERE lat IS NOT NULL) p
JOIN zone_lists z ON z.usable AND z.source != 'geo_places'
QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon, source ORDER BY distance_km, zone_id) = 1
