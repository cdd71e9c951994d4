-- Each city's monthly senders by their home.
-- uses: counted_events, user_travel_mart
SELECT
    city,
    date_trunc('month', event_time)::DATE AS month_start,
    count(DISTINCT user_id) FILTER (home_city = city) AS residents,
    count(DISTINCT user_id) FILTER (home_city != city) AS visitors,
    count(DISTINCT user_id) FILTER (home_city IS NULL) AS no_home
FROM counted_events
JOIN user_travel_mart USING (user_id)
WHERE event_type = 'message'
GROUP BY ALL
