WITH RECURSIVE dense AS (
    SELECT floor(lat * 20)::INT AS cell_lat, floor(lon * 20)::INT AS cell_lon,
           count(*) AS detections
    FROM foco_calor
    GROUP BY 1, 2
    QUALIFY detections * count(*) OVER () >= 2 * sum(detections) OVER ()
),
reached (cell_lat, cell_lon, lat, lon, found) AS (
    SELECT cell_lat, cell_lon, cell_lat, cell_lon, detections FROM dense
    UNION
    SELECT r.cell_lat, r.cell_lon, d.cell_lat, d.cell_lon, d.detections
    FROM reached r JOIN dense d ON abs(d.cell_lat - r.lat) <= 1 AND abs(d.cell_lon - r.lon) <= 1
)
SELECT cell_lat, cell_lon, detections, min(lat) AS zone_lat,
       first(lon ORDER BY lat, lon) AS zone_lon, count(*) AS zone_cells,
       sum(found)::BIGINT AS zone_detections
FROM dense JOIN reached USING (cell_lat, cell_lon)
GROUP BY ALL
