-- One row per distinct content.
-- uses: typed_rows
SELECT event_type, message_id, user_id, event_time, count(*) AS copies, min(load_date) AS first_load_date
FROM typed_rows
WHERE NOT is_new
GROUP BY content, event_type, message_id, user_id, event_time
