-- The user mart before and after the new delivery.
-- uses: stay_states
SELECT
    with_new,
    user_id,
    last(city ORDER BY stay_no) AS act_city,
    if(count(*) = 1, min(city), last(city ORDER BY stay_no) FILTER (diff_in_days > 27)) AS home_city,
    last(closing.listed_timezone ORDER BY stay_no) AS timezone,
    count(*) AS travel_count,
    list(city ORDER BY stay_no) AS travel_array,
    last(closing.local_time ORDER BY stay_no) AS local_time
FROM stay_states
GROUP BY with_new, user_id
