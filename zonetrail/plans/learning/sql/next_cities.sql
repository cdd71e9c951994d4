-- Each user's current city, and the first other city that they wrote from afterwards in the new delivery.
-- uses: city_stays, zoned_deliveries
SELECT
    s.user_id,
    s.city AS current_city,
    first(m.city ORDER BY m.event_time, m.message_id NULLS FIRST, m.zone_id) AS actual_city
FROM city_stays s
LEFT JOIN (SELECT * FROM zoned_deliveries WHERE is_new AND event_type = 'message') m
    ON m.user_id = s.user_id AND m.event_time > s.last_time AND m.city != s.city
WHERE s.next_city IS NULL
GROUP BY s.user_id, s.city
