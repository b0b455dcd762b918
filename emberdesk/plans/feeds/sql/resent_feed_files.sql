SELECT arquivo_id, nome, octet_length(conteudo) AS size_bytes,
       first(arquivo_id) OVER same_file AS original_arquivo_id,
       epoch(recebido_em - first(recebido_em) OVER same_file) / 3600 AS hours_after
FROM foco_arquivo
WHERE conteudo IS NOT NULL
WINDOW same_file AS (PARTITION BY nome, conteudo ORDER BY recebido_em, arquivo_id)
QUALIFY row_number() OVER same_file > 1
