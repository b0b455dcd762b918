WITH
-- include: shared/moves.sql
, stays AS (
    SELECT to_area_id AS area_id, year(moved_at)::INT AS year,
           epoch(lead(moved_at) OVER (PARTITION BY processo_id ORDER BY moved_at, move_id)
               - moved_at) / 3600 AS hours
    FROM timed
)
SELECT area_id, year, sigla, count(hours) AS closed_stays, count(*) - count(hours) AS open_stays,
       avg(hours) AS mean_hours,
       list_sort(list(hours))[(count(hours) + 1) // 2] AS median_hours,
       list_sort(list(hours))[(9 * count(hours) + 9) // 10] AS p90_hours
FROM stays LEFT JOIN area USING (area_id)
WHERE area_id IS NOT NULL
GROUP BY area_id, year, sigla
