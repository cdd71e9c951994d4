-- Each sender's latest message with its zone.
-- uses: last_position
SELECT * EXCLUDE (city, local_time) FROM last_position
