-- The status of every zone line, with its values if it is ok.
WITH split AS (
    -- Every second part between quote marks is quoted. Semicolons outside those become the real separator.
    SELECT
        file_name,
        line_no,
        string_split(line, '"')
            .list_transform(lambda part, number: if(number % 2 = 0, part, replace(part, ';', chr(31))))
            .array_to_string('')
            .string_split(chr(31))
            .list_transform(lambda field: trim(field, ' ')) AS fields
    FROM zone_file_lines
    WHERE line_no > 1 AND trim(line, ' ') != ''
),
checked AS (
    SELECT
        file_name,
        line_no,
        if(regexp_full_match(fields[1], '[+-]?\d+'), try_cast(fields[1] AS BIGINT), NULL) AS zone_id,
        fields[2] AS city,
        try_cast(replace(fields[3], ',', '.') AS DOUBLE) AS lat,
        try_cast(replace(fields[4], ',', '.') AS DOUBLE) AS lng,
        fields[5] AS timezone,
        CASE
            WHEN len(fields) != 5 THEN 'bad_shape'
            WHEN zone_id IS NULL THEN 'bad_id'
            WHEN city = '' THEN 'no_city'
            WHEN (abs(lat) <= 90 AND abs(lng) <= 180) IS NOT TRUE THEN 'bad_position'
            WHEN timezone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_timezone'
        END AS fault
    FROM split
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fault, zone_id ORDER BY file_name, line_no) AS occurrence FROM checked
)
SELECT
    file_name,
    line_no,
    coalesce(fault, if(occurrence = 1, 'ok', 'duplicate')) AS status,
    unnest(if(status = 'ok', struct_pack(zone_id, city, lat, lng, timezone), NULL))
FROM numbered
