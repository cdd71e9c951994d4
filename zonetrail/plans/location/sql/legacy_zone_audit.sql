-- Events by their true zone and the zone of the old formula.
-- uses: nearest_zone, legacy_position_zones
SELECT
    zone_id,
    legacy_zone_id,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share,
    zone_id = legacy_zone_id AS agrees
FROM nearest_zone
JOIN legacy_position_zones USING (lat, lon)
GROUP BY zone_id, legacy_zone_id
