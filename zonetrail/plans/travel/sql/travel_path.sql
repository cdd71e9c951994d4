-- Each user's cities as one text.
-- uses: user_travel_mart
SELECT
    user_id,
    travel_count,
    array_to_string([replace(replace(city, '\', '\\'), '>', '\>') FOR city IN travel_array], '>') AS travel_path
FROM user_travel_mart
