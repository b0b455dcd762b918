WITH monthly AS (SELECT bioma, date_trunc('month', data)::DATE AS month, id FROM foco_calor),
counts AS (
    SELECT bioma, month, count(id) AS detections
    FROM (
        SELECT bioma, unnest((SELECT list(DISTINCT month) FROM monthly)) AS month
        FROM (SELECT DISTINCT bioma FROM monthly WHERE bioma IS NOT NULL)
    )
    LEFT JOIN monthly USING (bioma, month)
    GROUP BY ALL
)
SELECT c.*, count(b.month)::INT AS baseline_years, avg(b.detections) AS baseline_mean,
       (c.detections - avg(b.detections)) / nullif(stddev_samp(b.detections), 0) AS z_score,
       coalesce(c.detections > max(b.detections), false) AS is_record
FROM counts c
LEFT JOIN counts b ON b.bioma = c.bioma AND month(b.month) = month(c.month) AND b.month < c.month
GROUP BY c.bioma, c.month, c.detections
