WITH days AS (
    SELECT municipio, data::DATE AS day, count(*) AS detections,
           count(DISTINCT satelite) AS satellites
    FROM foco_calor WHERE municipio IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       sum(e.detections) FILTER (e.day >= d.day - 6)::BIGINT AS last_7_days,
       sum(e.detections) FILTER (year(e.day) = year(d.day))::BIGINT AS year_to_date,
       coalesce(sum(e.detections) FILTER (e.day <= d.day - INTERVAL 1 YEAR), 0)::BIGINT
           AS previous_year_to_date
FROM days d
JOIN days e ON e.municipio = d.municipio AND e.day <= d.day AND year(e.day) >= year(d.day) - 1
GROUP BY ALL
