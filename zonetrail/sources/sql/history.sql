-- The events of the history, without the new delivery.
-- uses: typed_rows
SELECT * FROM typed_rows WHERE is_event AND NOT is_new
