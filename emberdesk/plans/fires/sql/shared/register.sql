register AS (
    SELECT municipio_id, municipio AS register_name,
           trim(upper(strip_accents(municipio)), ' ') AS folded
    FROM municipio WHERE uf_id = 'BA'
),
located AS (
    SELECT id, data, min(municipio_id) AS municipio_id
    FROM foco_calor JOIN register ON folded = trim(upper(strip_accents(municipio)), ' ')
    GROUP BY ALL
)
