WITH
-- include: ../../plans/feeds/sql/shared/lines.sql
, paced AS (
    SELECT floor(lat * 10)::INT AS cell_lat, floor(lon * 10)::INT AS cell_lon, data,
           epoch(data - lag(data) OVER (PARTITION BY cell_lat, cell_lon ORDER BY data)) AS pause
    FROM (SELECT DISTINCT lat, lon, data FROM counted)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 86400)
        OVER (PARTITION BY cell_lat, cell_lon ORDER BY data) AS episode
    FROM paced
)
SELECT cell_lat, cell_lon, min(data) AS started_at, max(data) AS ended_at,
       list_sort(list(data))[5] AS alert_at, count(*) AS detections
FROM numbered
GROUP BY cell_lat, cell_lon, episode
HAVING count(*) >= 5
