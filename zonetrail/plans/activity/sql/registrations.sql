-- Each sender's first dated, located message.
-- uses: flagged_event_states
SELECT user_id, message_id, event_time AS registered_at, zone_id, month, week
FROM flagged_event_states
WHERE registers AND NOT with_new
