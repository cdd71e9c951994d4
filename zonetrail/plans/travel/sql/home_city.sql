-- Each user's home city.
-- uses: user_travel_mart
SELECT user_id, home_city FROM user_travel_mart
