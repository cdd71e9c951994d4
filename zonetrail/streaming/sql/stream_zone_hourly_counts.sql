-- Hourly counts of the events that arrived at most two days late.
-- uses: counted_events
SELECT
    zone_id,
    date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM counted_events
WHERE load_date - event_date <= 2
GROUP BY ALL
