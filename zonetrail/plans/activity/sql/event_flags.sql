-- Each dated, located event with its calendar numbers and a flag per type and for registrations.
-- uses: flagged_event_states
SELECT
    message_id, user_id, event_time, event_date, zone_id, month, week,
    (event_type = 'message')::INT AS messages,
    (event_type = 'reaction')::INT AS reactions,
    (event_type = 'subscription')::INT AS subscriptions,
    registers::INT AS registrations
FROM flagged_event_states
WHERE NOT with_new
