-- Each sender's latest message.
-- uses: latest_message_states
SELECT * EXCLUDE (with_new) FROM latest_message_states WHERE NOT with_new
