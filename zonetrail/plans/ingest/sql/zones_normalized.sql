-- The typed zone and place lists.
-- uses: zone_lists
SELECT * EXCLUDE (listed_timezone) FROM zone_lists WHERE source IN ('geo_zones', 'geo_places')
