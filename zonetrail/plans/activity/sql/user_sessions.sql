-- Each user's events, cut at pauses of more than 30 minutes.
-- uses: zoned_history
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM zoned_history
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    first(zone_id ORDER BY event_time, zone_id) FILTER (zone_id IS NOT NULL) AS zone_id
FROM numbered
GROUP BY user_id, session_no
