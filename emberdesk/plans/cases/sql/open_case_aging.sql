WITH
-- include: shared/moves.sql
, latest AS (
    SELECT *, DATE '2025-10-20' - moved_at::DATE AS age
    FROM timed WHERE moved_at < DATE '2025-10-20'
    QUALIFY row_number() OVER (PARTITION BY processo_id ORDER BY moved_at DESC, move_id DESC) = 1
)
SELECT to_area_id AS area_id, to_user_id AS user_id, nome AS user_name, count(*) AS open_cases,
       count(*) FILTER (age <= 30) AS up_to_30,
       count(*) FILTER (age BETWEEN 31 AND 365) AS from_31_to_365,
       count(*) FILTER (age > 365) AS over_365,
       first(processo_id ORDER BY moved_at, move_id) AS oldest_case
FROM latest LEFT JOIN catalogo ON tabela = 'usuario' AND codigo = to_user_id
WHERE to_unit
GROUP BY ALL
