WITH
-- include: shared/register.sql
,
-- include: ../../cases/sql/shared/moves.sql
, fires AS (
    SELECT municipio_id, year(data)::INT AS year, count(*) AS seen FROM located GROUP BY ALL
),
filings AS (
    SELECT municipio_id, year(data_formacao)::INT AS year, count(*) AS opened,
           count(*) FILTER (processo_id <> '' AND processo_id IN (
               SELECT processo_id FROM moves WHERE to_unit
           )) AS reached
    FROM processo WHERE data_formacao IS NOT NULL GROUP BY ALL
)
SELECT municipio_id, year, register_name AS municipio, coalesce(seen, 0) AS detections,
       coalesce(opened, 0) AS cases, coalesce(reached, 0) AS unit_cases,
       detections / opened AS detections_per_case
FROM fires FULL JOIN filings USING (municipio_id, year) JOIN register USING (municipio_id)
