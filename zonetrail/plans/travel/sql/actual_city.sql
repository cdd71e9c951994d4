-- Each user's current city and last local time.
-- uses: user_travel_mart
SELECT user_id, act_city, timezone, local_time FROM user_travel_mart
