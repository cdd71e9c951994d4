-- The zone mart with years kept apart.
-- uses: flagged_event_states
SELECT DISTINCT
    year(event_time)::INT AS year, isoyear(event_time)::INT AS week_year, month, week, zone_id,
    count(*) FILTER (event_type = 'message') OVER w AS week_message,
    count(*) FILTER (event_type = 'reaction') OVER w AS week_reaction,
    count(*) FILTER (event_type = 'subscription') OVER w AS week_subscription,
    count(*) FILTER (registers) OVER w AS week_user,
    count(*) FILTER (event_type = 'message') OVER m AS month_message,
    count(*) FILTER (event_type = 'reaction') OVER m AS month_reaction,
    count(*) FILTER (event_type = 'subscription') OVER m AS month_subscription,
    count(*) FILTER (registers) OVER m AS month_user
FROM flagged_event_states
WHERE NOT with_new
WINDOW w AS (PARTITION BY zone_id, isoyear(event_time), week), m AS (PARTITION BY zone_id, year(event_time), month)
