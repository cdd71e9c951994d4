-- The first and last message of each stay, with the cities and times of the bounds around it.
-- uses: stay_states
WITH bounds AS (
    SELECT
        user_id, stay_no, city, opening.event_time, opening.message_id, opening.zone_id,
        if(message_count = 1, 'only', 'arrival') AS bound
    FROM stay_states
    WHERE NOT with_new
    UNION ALL
    SELECT user_id, stay_no, city, closing.event_time, closing.message_id, closing.zone_id, 'departure'
    FROM stay_states
    WHERE NOT with_new AND message_count > 1
)
SELECT
    *,
    lag(city) OVER w AS prev_city,
    lead(city) OVER w AS next_city,
    coalesce(lag(event_time) OVER w, event_time) AS prev_datetime,
    coalesce(lead(event_time) OVER w, event_time + INTERVAL 24 HOUR) AS next_datetime
FROM bounds
WINDOW w AS (PARTITION BY user_id ORDER BY stay_no, bound)
