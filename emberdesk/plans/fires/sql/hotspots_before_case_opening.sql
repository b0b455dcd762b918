WITH
-- include: shared/register.sql
SELECT processo_id, p.municipio_id,
       count(*) FILTER (data >= data_formacao - INTERVAL 30 DAY) AS detections_30_days,
       max({'data': data, 'id': id}).id AS last_id, max(data) AS last_at
FROM processo p
LEFT JOIN located h ON h.municipio_id = p.municipio_id AND data <= data_formacao
WHERE data_formacao IS NOT NULL AND p.municipio_id IS NOT NULL
GROUP BY ALL
