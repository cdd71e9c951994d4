-- The sizes of the three marts.
-- uses: user_travel_mart, zone_activity_mart, recommended_pairs
SELECT 1 AS step, 'first_mart' AS mart, count(*) AS row_count FROM user_travel_mart
UNION ALL
SELECT 2, 'second_mart', count(*) FROM zone_activity_mart
UNION ALL
SELECT 3, 'third_mart', count(*) FROM recommended_pairs
