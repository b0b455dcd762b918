WITH
-- include: ../../plans/feeds/sql/shared/lines.sql
SELECT date_trunc('hour', data) AS hour, floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon,
       count(DISTINCT (lat, lon, data)) AS detections
FROM counted
GROUP BY ALL
