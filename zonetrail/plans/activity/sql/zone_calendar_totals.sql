-- Activity by day, week and month, per zone and over all zones.
-- uses: flagged_event_states
SELECT
    grain,
    date_trunc(grain, event_time)::DATE AS period_start,
    zone_id,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(*) FILTER (registers) AS registrations,
    count(DISTINCT user_id) AS active_users
FROM flagged_event_states, unnest(['day', 'week', 'month']) AS grains (grain)
WHERE NOT with_new
GROUP BY grain, period_start, ROLLUP (zone_id)
