WITH
-- include: ../../plans/feeds/sql/shared/lines.sql
SELECT d.linha_id, d.recebido_em AS received_at, min(m.recebido_em) AS confirmed_at
FROM counted d
LEFT JOIN counted m
    ON m.feed = 'mensal' AND m.lat = d.lat AND m.lon = d.lon AND m.data = d.data
    AND m.recebido_em BETWEEN d.recebido_em AND d.recebido_em + INTERVAL 45 DAY
WHERE d.feed = 'diario'
GROUP BY ALL
