WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY processo_id) AS link_count
    FROM processo_cliente
    WHERE processo_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY processo_id ORDER BY gerador_acao NULLS FIRST, cliente_id NULLS FIRST
    ) = 1
)
SELECT processo_id, cliente_id, link_count, if(link_count > 1, '0', gerador_acao) AS action_flag,
       m.municipio AS client_municipality, m.uf_id AS client_state
FROM chosen
LEFT JOIN cliente USING (cliente_id)
LEFT JOIN cep USING (cep_id)
LEFT JOIN municipio m USING (municipio_id, uf_id)
