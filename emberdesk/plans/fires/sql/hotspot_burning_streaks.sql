WITH days AS (
    SELECT municipio, data::DATE AS day, count(*) AS detections
    FROM foco_calor WHERE municipio IS NOT NULL GROUP BY ALL
),
starts AS (
    FROM days d
    WHERE NOT EXISTS (FROM days e WHERE e.municipio = d.municipio AND e.day = d.day - 1)
)
SELECT d.municipio, s.day AS first_day, max(d.day) AS last_day, count(*)::INT AS days,
       sum(d.detections)::BIGINT AS detections,
       first(d.day ORDER BY d.detections DESC, d.day) AS peak_day
FROM days d ASOF JOIN starts s ON s.municipio = d.municipio AND s.day <= d.day
GROUP BY d.municipio, s.day
HAVING count(*) >= 2
