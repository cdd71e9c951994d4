-- The city zones that have a centre.
-- uses: zone_lists
SELECT * FROM zone_lists WHERE source = 'geo_zones' AND usable
