WITH arrivals AS (
    SELECT edicao_id, pagina, min(recebido_em) AS arrived_at
    FROM diario_pagina
    WHERE texto IS NOT NULL
    GROUP BY ALL
), editions AS (
    SELECT e.edicao_id, dia, greatest(paginas, 0) AS due,
           greatest(paginas, 0) - count(pagina) AS missing, max(arrived_at) AS arrived_at
    FROM diario_edicao e
    LEFT JOIN arrivals a ON a.edicao_id = e.edicao_id AND pagina BETWEEN 1 AND paginas
    GROUP BY e.edicao_id, dia, paginas
), days AS (
    SELECT range::DATE AS dia FROM range(DATE '2022-09-09', DATE '2025-10-20', INTERVAL 1 DAY)
)
SELECT dia,
       CASE WHEN count(edicao_id) = 0 THEN 'no_edition' WHEN sum(missing) = 0 THEN 'complete'
            WHEN sum(missing) = sum(due) THEN 'missed' ELSE 'partial' END AS status,
       count(edicao_id) AS editions, count(*) FILTER (missing = 0) AS complete_editions,
       coalesce(sum(due), 0)::BIGINT AS pages_due, coalesce(sum(missing), 0)::BIGINT AS pages_missing,
       CASE WHEN sum(missing) = 0 THEN max(arrived_at) END AS completed_at
FROM days LEFT JOIN editions USING (dia)
GROUP BY dia
