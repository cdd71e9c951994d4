-- Pairs of users who were within a kilometre and ten minutes of each other on at least two days.
-- uses: user_fixes
WITH compared AS (
    SELECT
        a.user_id AS user_left,
        b.user_id AS user_right,
        least(a.event_time, b.event_time) AS met_at,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS km
    FROM user_fixes a
    JOIN user_fixes b ON b.event_time BETWEEN a.event_time - INTERVAL 10 MINUTE AND a.event_time + INTERVAL 10 MINUTE
)
SELECT
    user_left,
    user_right,
    count(DISTINCT met_at::DATE) AS meeting_days,
    min(met_at) AS first_met,
    max(met_at) AS last_met,
    min(km) AS closest_km
FROM compared
WHERE km < 1 AND user_right != least(user_left, user_right)
GROUP BY user_left, user_right
HAVING meeting_days >= 2
