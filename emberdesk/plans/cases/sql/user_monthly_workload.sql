WITH
-- include: shared/moves.sql
SELECT user_id, date_trunc('month', moved_at)::DATE AS month, nome AS user_name,
       count(*) FILTER (part = 'from_user_id') AS sent,
       count(*) FILTER (part = 'to_user_id') AS received, count(DISTINCT processo_id) AS cases
FROM (FROM timed UNPIVOT (user_id FOR part IN (from_user_id, to_user_id)))
LEFT JOIN catalogo ON tabela = 'usuario' AND codigo = user_id
GROUP BY ALL
