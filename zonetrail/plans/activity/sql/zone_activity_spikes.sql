-- Days with more than three times the zone's mean of the 28 days before.
-- uses: counted_events
WITH daily AS (
    SELECT zone_id, event_date, count(*) AS event_count FROM counted_events GROUP BY ALL
)
SELECT
    d.zone_id,
    d.event_date,
    d.event_count,
    coalesce(sum(earlier.event_count), 0) / 28 AS baseline,
    d.event_count / nullif(baseline, 0) AS ratio
FROM daily d
LEFT JOIN daily earlier ON earlier.zone_id = d.zone_id AND d.event_date - earlier.event_date BETWEEN 1 AND 28
WHERE d.event_date >= (SELECT min(event_date) + 28 FROM daily) AND d.event_count >= 10
GROUP BY d.zone_id, d.event_date, d.event_count
HAVING 28 * d.event_count > 3 * coalesce(sum(earlier.event_count), 0)
