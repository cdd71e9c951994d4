-- Each user's stays.
-- uses: stay_states
SELECT user_id, stay_no, city, prev_city, next_city, first_time, last_time, message_count, diff_in_days
FROM stay_states
WHERE NOT with_new
