WITH due (feed, periodo, starts_on, length, file_name) AS (
    SELECT 'anual', strftime(range, '%Y'), range, INTERVAL 1 YEAR, 'focos_br_todos-sats_%s.zip'
    FROM range(DATE '2003-01-01', DATE '2025-01-01', INTERVAL 1 YEAR)
    UNION ALL
    SELECT 'mensal', strftime(range, '%Y%m'), range, INTERVAL 1 MONTH, 'focos_mensal_br_%s.csv'
    FROM range(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)
    UNION ALL
    SELECT 'diario', strftime(range, '%Y%m%d'), range, INTERVAL 1 DAY, 'focos_diario_br_%s.csv'
    FROM range(DATE '2025-10-01', DATE '2025-10-20', INTERVAL 1 DAY)
)
SELECT feed, periodo, starts_on::DATE AS starts_on, (starts_on + length)::DATE - 1 AS ends_on,
       printf(file_name, periodo) AS file_name,
       (SELECT count(conteudo) FROM foco_arquivo a
           WHERE a.feed = due.feed AND a.periodo = due.periodo) AS deliveries,
       count(data) AS stored_rows, count(DISTINCT data::DATE) AS stored_days,
       count(data) = 0 AS missing
FROM due LEFT JOIN foco_calor ON data >= starts_on AND data < starts_on + length
GROUP BY feed, periodo, due.starts_on, length, due.file_name
