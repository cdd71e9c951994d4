-- The rows of all zone and place lists with typed values.
WITH listed AS (
    SELECT 'geo_zones' AS source, * FROM geo_zones
    UNION ALL
    SELECT 'geo_zones_revised', * FROM geo_zones_revised
    UNION ALL
    SELECT 'geo_places', * FROM geo_places
),
parsed AS (
    SELECT
        source, id, city, timezone AS listed_timezone,
        try_cast(replace(trim(lat), ',', '.') AS DOUBLE) AS north,
        try_cast(replace(trim(lng), ',', '.') AS DOUBLE) AS east
    FROM listed
)
SELECT
    source,
    id AS zone_id,
    city,
    if(abs(north) <= 90, north, NULL) AS lat,
    if(abs(east) <= 180, east, NULL) AS lng,
    if(listed_timezone IN (SELECT name FROM pg_timezone_names()), listed_timezone, NULL) AS timezone,
    lat IS NOT NULL AND lng IS NOT NULL AS usable,
    listed_timezone
FROM parsed
