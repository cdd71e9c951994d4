-- Long hops that are too fast.
-- uses: user_hops
SELECT * FROM user_hops WHERE distance_km > 100 AND (speed_kmh > 1000 OR from_time = to_time)
