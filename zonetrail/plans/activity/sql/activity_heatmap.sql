-- Events and users per map cell at three zoom levels.
-- uses: history
SELECT
    cells_per_degree,
    floor(lat * cells_per_degree)::INT AS cell_y,
    floor(if(lon = 180, -180, lon) * cells_per_degree)::INT AS cell_x,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM history, unnest([1, 16, 128]) AS levels (cells_per_degree)
WHERE lat IS NOT NULL
GROUP BY ALL
