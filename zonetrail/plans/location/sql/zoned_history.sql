-- The events of the history, with zone columns where they have a position.
-- uses: zoned_deliveries
SELECT * FROM zoned_deliveries WHERE NOT is_new
