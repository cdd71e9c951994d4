-- Activity by local weekday and hour.
-- uses: counted_events
SELECT
    zone_id,
    isodow(local_time)::INT AS local_weekday,
    hour(local_time)::INT AS local_hour,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM counted_events
WHERE local_time IS NOT NULL
GROUP BY zone_id, local_weekday, local_hour
