WITH steps AS (
    SELECT satelite, day AS last_seen,
           lead(day) OVER (PARTITION BY satelite ORDER BY day) AS next_seen
    FROM (SELECT DISTINCT satelite, data::DATE AS day FROM foco_calor WHERE satelite IS NOT NULL)
)
SELECT *, (next_seen - last_seen - 1)::INT AS silent_days,
       (SELECT count(*) FROM foco_calor WHERE data::DATE > last_seen AND data::DATE < next_seen)
           AS other_detections
FROM steps
WHERE silent_days >= 30
