-- The runs of stays elsewhere that follow a stay at home.
-- uses: stay_states, user_travel_mart
WITH counted AS (
    SELECT *, count(*) FILTER (city = home_city) OVER (PARTITION BY user_id ORDER BY stay_no) AS trip_no
    FROM stay_states
    JOIN user_travel_mart USING (user_id)
    WHERE NOT with_new
)
SELECT
    user_id,
    trip_no,
    home_city,
    first(prev_time ORDER BY stay_no) AS left_at,
    last(next_time ORDER BY stay_no) AS returned_at,
    list(city ORDER BY stay_no) AS cities
FROM counted
WHERE trip_no > 0 AND city != home_city
GROUP BY ALL
