-- Distinct events per day and zone, by the delivery that first brought them.
-- uses: zoned_deliveries
SELECT
    event_date,
    zone_id,
    count(*) FILTER (NOT only_new) AS rows_before,
    count(*) FILTER (only_new) AS rows_inserted,
    count(*) AS rows_after
FROM (
    SELECT event_date, zone_id, bool_and(is_new) AS only_new
    FROM zoned_deliveries
    WHERE event_time IS NOT NULL AND lat IS NOT NULL
    GROUP BY content, event_date, zone_id
)
GROUP BY ALL
