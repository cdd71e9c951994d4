-- The zone mart before and after the new delivery.
-- uses: flagged_event_states
SELECT DISTINCT
    with_new, month, week, zone_id,
    count(*) FILTER (event_type = 'message') OVER w AS week_message,
    count(*) FILTER (event_type = 'reaction') OVER w AS week_reaction,
    count(*) FILTER (event_type = 'subscription') OVER w AS week_subscription,
    count(*) FILTER (registers) OVER w AS week_user,
    count(*) FILTER (event_type = 'message') OVER m AS month_message,
    count(*) FILTER (event_type = 'reaction') OVER m AS month_reaction,
    count(*) FILTER (event_type = 'subscription') OVER m AS month_subscription,
    count(*) FILTER (registers) OVER m AS month_user
FROM flagged_event_states
WINDOW w AS (PARTITION BY with_new, zone_id, week), m AS (PARTITION BY with_new, zone_id, month)
