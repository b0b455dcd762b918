WITH cells AS (
    SELECT cells_per_degree, year(data)::INT AS year,
           floor(lat * cells_per_degree)::INT AS cell_lat,
           floor(lon * cells_per_degree)::INT AS cell_lon,
           count(*) AS detections, count(DISTINCT data::DATE) AS fire_days
    FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM foco_calor)
    GROUP BY ALL
)
SELECT c.*, sum(around.detections)::BIGINT AS neighbourhood
FROM cells c
JOIN cells around
    ON around.cells_per_degree = c.cells_per_degree AND around.year = c.year
    AND abs(around.cell_lat - c.cell_lat) <= 1 AND abs(around.cell_lon - c.cell_lon) <= 1
GROUP BY ALL
