-- Events by their zone in the old and in the new edition.
-- uses: nearest_zone, position_zones
SELECT
    e.zone_id AS old_zone_id,
    z.zone_id AS new_zone_id,
    e.city AS old_city,
    z.city AS new_city,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    e.zone_id != z.zone_id OR e.city != z.city AS changed
FROM nearest_zone e
JOIN position_zones z ON z.lat = e.lat AND z.lon = e.lon AND z.source = 'geo_zones_revised'
GROUP BY ALL
