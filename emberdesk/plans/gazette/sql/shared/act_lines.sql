pages AS (
    SELECT edicao_id, dia, pagina, arg_max(texto, pagina_id) AS texto
    FROM diario_edicao JOIN diario_pagina USING (edicao_id)
    WHERE dia BETWEEN '2022-09-09' AND '2025-10-19' AND pagina BETWEEN 1 AND paginas
      AND texto IS NOT NULL
    GROUP BY edicao_id, dia, paginas, pagina
    QUALIFY count(*) OVER (PARTITION BY edicao_id) = paginas
), lines AS (
    SELECT edicao_id, dia, pagina, line_no, trim(padded, E' \t\r') AS line,
           regexp_full_match(line, '(INSTITUTO|PREFEITURA|SECRETARIA) DE \P{Ll}+') AS is_issuer,
           regexp_full_match(line, '(AVISO|DECRETO|EDITAL|PORTARIA|RESOLUÇÃO) N[º°] \d+/\d{4}') AS is_act
    FROM pages, unnest(string_split(texto, E'\n')) WITH ORDINALITY split (padded, line_no)
    WHERE line <> '' AND NOT regexp_full_match(line, 'DIÁRIO OFICIAL \| \d\d/\d\d/\d{4} \| Página \d+')
), act_lines AS (
    SELECT *, sum(is_act::INT) OVER so_far::INT AS act_no,
           sum(is_issuer::INT) OVER so_far::INT AS publication_no,
           last_value(if(is_issuer, line, NULL) IGNORE NULLS) OVER so_far AS issuer,
           last_value(CASE WHEN is_act THEN line WHEN is_issuer THEN '' END IGNORE NULLS) OVER so_far
               AS heading
    FROM lines
    WINDOW so_far AS (PARTITION BY edicao_id ORDER BY pagina, line_no)
    QUALIFY heading <> ''
)
