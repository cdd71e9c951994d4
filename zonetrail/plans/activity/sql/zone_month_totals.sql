-- Activity per zone and month number.
-- uses: flagged_event_states
SELECT
    zone_id,
    month,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(*) FILTER (registers) AS registrations
FROM flagged_event_states
WHERE NOT with_new
GROUP BY ALL
