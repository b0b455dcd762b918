WITH
-- include: shared/unit_stays.sql
SELECT tipo_processo_id, year(entered_at)::INT AS year, nome AS case_type, count(*) AS cases,
       count(days) AS finished,
       count(*) FILTER (left_at <= entered_at + INTERVAL 720 HOUR) AS within_30_days,
       avg(days) AS mean_days, list_sort(list(days))[(count(days) + 1) // 2] AS median_days
FROM (SELECT *, epoch(left_at - entered_at) / 86400 AS days FROM stays)
LEFT JOIN processo USING (processo_id)
LEFT JOIN catalogo ON tabela = 'tipo_processo' AND codigo = tipo_processo_id
GROUP BY 1, 2, 3
