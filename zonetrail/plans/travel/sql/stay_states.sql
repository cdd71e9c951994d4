-- Each user's stays before and after the new delivery.
-- uses: zoned_states
WITH messages AS (
    SELECT DISTINCT with_new, user_id, event_time, message_id, zone_id, city, listed_timezone, local_time
    FROM zoned_states
    WHERE event_type = 'message' AND user_id IS NOT NULL AND event_time IS NOT NULL AND lat IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER w AS n, lag(city) OVER w AS city_before, lag(event_time) OVER w AS time_before
    FROM messages
    WINDOW w AS (PARTITION BY with_new, user_id ORDER BY event_time, message_id NULLS FIRST, zone_id)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (city IS DISTINCT FROM city_before) OVER (PARTITION BY with_new, user_id ORDER BY n) AS stay_no
    FROM ordered
),
grouped AS (
    SELECT
        with_new, user_id, stay_no, city,
        count(*) AS message_count, arg_min(m, n) AS opening, arg_max(m, n) AS closing
    FROM numbered m
    GROUP BY ALL
)
SELECT
    *,
    lag(city) OVER w AS prev_city,
    lead(city) OVER w AS next_city,
    opening.event_time AS first_time,
    closing.event_time AS last_time,
    opening.time_before AS prev_time,
    lead(opening.event_time) OVER w AS next_time,
    (
        coalesce(next_time, last_time + INTERVAL 24 HOUR)::DATE
        - if(message_count = 1, coalesce(prev_time, first_time), first_time)::DATE
    )::INT AS diff_in_days
FROM grouped
WINDOW w AS (PARTITION BY with_new, user_id ORDER BY stay_no)
