WITH used (source_table, source_column, code, is_known) AS (
    SELECT 'movimento_processo', 'processo_id', processo_id,
           processo_id IN (SELECT processo_id FROM processo)
    FROM movimento_processo
    UNION ALL
    SELECT 'movimento_processo', name, code, code IN (SELECT area_id FROM area)
    FROM movimento_processo
    UNPIVOT INCLUDE NULLS (code FOR name IN (area_usuario_inicio_id, area_usuario_destino_id))
    UNION ALL
    SELECT 'movimento_processo', name, code, code IN (
        SELECT codigo FROM catalogo
        WHERE tabela = if(name = 'status_processo_id', 'status_processo', 'usuario')
    )
    FROM movimento_processo
    UNPIVOT INCLUDE NULLS (
        code FOR name IN (usuario_inicio_id, usuario_destino_id, status_processo_id)
    )
    UNION ALL
    SELECT 'processo', name, code,
           code IN (SELECT codigo FROM catalogo WHERE tabela || '_id' = name)
    FROM processo
    UNPIVOT INCLUDE NULLS (
        code FOR name IN (familia_processo_id, grupo_tipo_processo_id, tipo_processo_id)
    )
    UNION ALL
    SELECT 'processo', 'municipio_id', municipio_id, municipio_id IN (
        SELECT municipio_id FROM (FROM municipio UNION ALL FROM municipio_ba) WHERE uf_id = 'BA'
    )
    FROM processo
    UNION ALL
    SELECT 'processo_cliente', 'processo_id', processo_id,
           processo_id IN (SELECT processo_id FROM processo)
    FROM processo_cliente
    UNION ALL
    SELECT 'processo_cliente', 'cliente_id', cliente_id,
           cliente_id IN (SELECT cliente_id FROM cliente)
    FROM processo_cliente
    UNION ALL
    SELECT 'cliente', 'cep_id', cep_id, cep_id IN (SELECT cep_id FROM cep) FROM cliente
    UNION ALL
    SELECT 'cep', 'municipio_id', municipio_id,
           EXISTS (FROM municipio m WHERE m.municipio_id = cep.municipio_id AND m.uf_id = cep.uf_id)
    FROM cep
), refs AS (
    SELECT source_table, unnest(source_columns) AS source_column
    FROM (
        VALUES ('movimento_processo',
                ['processo_id', 'area_usuario_inicio_id', 'area_usuario_destino_id',
                 'usuario_inicio_id', 'usuario_destino_id', 'status_processo_id']),
               ('processo',
                ['familia_processo_id', 'grupo_tipo_processo_id', 'tipo_processo_id', 'municipio_id']),
               ('processo_cliente', ['processo_id', 'cliente_id']),
               ('cliente', ['cep_id']),
               ('cep', ['municipio_id'])
    ) listed (source_table, source_columns)
)
SELECT source_table, source_column, count(used.source_table) AS total_rows,
       count(used.source_table) - count(code) AS null_rows,
       count(code) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT code) FILTER (NOT is_known) AS orphan_values
FROM refs LEFT JOIN used USING (source_table, source_column)
GROUP BY ALL
