-- Distinct users per zone over the trailing 1, 7 and 28 days.
-- uses: counted_events
WITH visits AS (
    SELECT DISTINCT zone_id, user_id, event_date AS visited FROM counted_events WHERE user_id IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS event_date FROM visits
)
SELECT
    z.zone_id,
    event_date,
    count(DISTINCT user_id) FILTER (visited = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (visited > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT * FROM (SELECT DISTINCT zone_id FROM visits), days) z
LEFT JOIN visits v ON v.zone_id = z.zone_id AND visited BETWEEN event_date - 27 AND event_date
GROUP BY ALL
