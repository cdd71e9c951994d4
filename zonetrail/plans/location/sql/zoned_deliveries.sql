-- The events of both deliveries, with zone columns where they have a position.
-- uses: typed_rows, position_zones
SELECT
    e.*,
    event_time::DATE AS event_date,
    zone_id, city, listed_timezone, distance_km,
    timezone(z.timezone, timezone('UTC', event_time)) AS local_time
FROM typed_rows e
LEFT JOIN position_zones z ON z.lat = e.lat AND z.lon = e.lon AND z.source = 'geo_zones'
WHERE is_event
