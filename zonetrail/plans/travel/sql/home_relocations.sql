-- Long stays in another city than the previous long stay.
-- uses: city_stays
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY stay_no) AS move_no,
    from_city,
    city AS to_city,
    first_time AS moved_at,
    diff_in_days AS stay_days
FROM (
    SELECT *, lag(city) OVER (PARTITION BY user_id ORDER BY stay_no) AS from_city
    FROM city_stays
    WHERE diff_in_days > 27
)
WHERE from_city != city
