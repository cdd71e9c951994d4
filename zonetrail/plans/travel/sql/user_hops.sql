-- The way from each fix to the next.
-- uses: user_fixes
SELECT
    b.user_id,
    b.fix_no,
    a.event_time AS from_time,
    b.event_time AS to_time,
    2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )) AS distance_km,
    distance_km / nullif((epoch_us(to_time) - epoch_us(from_time)) / 3.6e9, 0) AS speed_kmh
FROM user_fixes a
JOIN user_fixes b ON b.user_id = a.user_id AND b.fix_no = a.fix_no + 1
