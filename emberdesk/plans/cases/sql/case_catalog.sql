SELECT processo_id, numero AS case_number,
       (SELECT nome FROM catalogo WHERE tabela = 'familia_processo'
           AND codigo = familia_processo_id) AS case_family,
       (SELECT nome FROM catalogo WHERE tabela = 'grupo_tipo_processo'
           AND codigo = grupo_tipo_processo_id) AS case_group,
       (SELECT nome FROM catalogo WHERE tabela = 'tipo_processo'
           AND codigo = tipo_processo_id) AS case_type,
       descricao AS description, data_formacao AS opened_at,
       if(municipio_id IS NULL, 'Sem registro no banco', coalesce(own.municipio, general.municipio))
           AS case_municipality
FROM processo
LEFT JOIN (FROM municipio_ba WHERE uf_id = 'BA') own USING (municipio_id)
LEFT JOIN (FROM municipio WHERE uf_id = 'BA') general USING (municipio_id)
