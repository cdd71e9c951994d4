-- The dated, located events before and after the new delivery, with calendar and a flag on registrations.
-- uses: zoned_states
SELECT
    *,
    month(event_time)::INT AS month,
    weekofyear(event_time)::INT AS week,
    event_type = 'message' AND user_id IS NOT NULL AND row_number() OVER (
        PARTITION BY with_new, event_type, user_id ORDER BY event_time, message_id NULLS FIRST, zone_id
    ) = 1 AS registers
FROM zoned_states
WHERE event_time IS NOT NULL AND lat IS NOT NULL
