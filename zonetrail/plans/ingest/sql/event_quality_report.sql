-- Defective, late and repeated rows per day of arrival and type.
-- uses: typed_rows
SELECT
    load_date,
    event_type,
    count(*) AS row_count,
    count(*) FILTER (user_id IS NULL) AS no_actor,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (lat IS NULL) AS no_position,
    count(*) FILTER (user_id IS NULL OR event_time IS NULL OR lat IS NULL) AS defective,
    count(*) FILTER (event_time::DATE < load_date) AS late_rows,
    count(*) - count(DISTINCT content) AS repeated_rows
FROM typed_rows
WHERE NOT is_new
GROUP BY ALL
