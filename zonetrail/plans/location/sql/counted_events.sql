-- The dated, located events of the history.
-- uses: zoned_history
SELECT * FROM zoned_history WHERE event_time IS NOT NULL AND lat IS NOT NULL
