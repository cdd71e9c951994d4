-- What is known before the new delivery (with_new is false) and after it.
-- uses: zoned_deliveries
SELECT false AS with_new, * FROM zoned_deliveries WHERE NOT is_new
UNION ALL
SELECT true, * FROM zoned_deliveries
