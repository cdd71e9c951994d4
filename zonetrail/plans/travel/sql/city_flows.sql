-- Moves between cities per month.
-- uses: city_stays
SELECT
    date_trunc('month', b.first_time)::DATE AS month_start,
    a.city AS from_city,
    b.city AS to_city,
    count(*) AS moves,
    count(DISTINCT a.user_id) AS travellers,
    avg((epoch_us(b.first_time) - epoch_us(a.last_time)) / 3.6e9) AS mean_gap_hours
FROM city_stays a
JOIN city_stays b ON b.user_id = a.user_id AND b.stay_no = a.stay_no + 1
GROUP BY ALL
