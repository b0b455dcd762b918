WITH ranked AS (
    SELECT year(data)::INT AS year, municipio, count(*) AS detections,
           rank() OVER (PARTITION BY year ORDER BY count(*) DESC)::INT AS position
    FROM foco_calor WHERE municipio IS NOT NULL GROUP BY 1, 2
)
SELECT r.*, r.detections / (SELECT count(*) FROM foco_calor WHERE year(data) = r.year) AS share,
       earlier.position AS previous_position
FROM ranked r
LEFT JOIN ranked earlier ON earlier.municipio = r.municipio AND earlier.year = r.year - 1
WHERE r.position <= 10
