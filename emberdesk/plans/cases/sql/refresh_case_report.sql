SELECT *, EXISTS (
    FROM movimento_processo m
    WHERE m.processo_id = report.processo_id AND data_hora >= TIMESTAMP '2025-10-01'
) AS refreshed
FROM (
    -- include: case_routing_report.sql
) report
