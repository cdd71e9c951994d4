-- Three consecutive cities that at least two users have passed through.
-- uses: city_stays
SELECT
    prev_city AS city_1,
    city AS city_2,
    next_city AS city_3,
    count(*) AS passages,
    count(DISTINCT user_id) AS travellers,
    prev_city = next_city AS round_trip
FROM city_stays
WHERE prev_city IS NOT NULL AND next_city IS NOT NULL
GROUP BY ALL
HAVING travellers >= 2
