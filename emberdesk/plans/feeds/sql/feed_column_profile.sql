WITH
-- include: shared/lines.sql
, counts AS (
    SELECT feed, column_name, cell,
           count(cell) OVER (PARTITION BY feed, column_name, cell) AS times
    FROM cells UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (lat, lon, data_hora_gmt, satelite, municipio, estado, pais, bioma)
    )
)
SELECT feed, column_name, count(*) AS lines, count(*) - count(cell) AS missing,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length,
       first(cell ORDER BY times DESC, cell) AS top_value, max(times) AS top_count
FROM counts
GROUP BY ALL
