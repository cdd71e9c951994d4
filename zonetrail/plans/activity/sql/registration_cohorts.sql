-- Active users by zone and month of registration and months since.
-- uses: registrations, history
WITH cohorts AS (
    SELECT
        user_id,
        zone_id,
        date_trunc('month', registered_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY zone_id, cohort_month) AS cohort_size
    FROM registrations
)
SELECT
    zone_id,
    cohort_month,
    datediff('month', cohort_month, event_time)::INT AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / cohort_size AS retention
FROM cohorts
JOIN history USING (user_id)
WHERE event_time >= cohort_month
GROUP BY zone_id, cohort_month, months_since, cohort_size
