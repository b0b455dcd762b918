WITH
-- include: shared/act_lines.sql
, mentions AS (
    SELECT edicao_id, act_no, upper(citation) AS case_number, dia, issuer,
           split_part(heading, ' ', 1) AS kind, count(*) AS mentions
    FROM act_lines,
         unnest(regexp_extract_all(replace(line, '_', ' '), '\b\d{4}-\d{7,}/[A-Za-z]{3}\b'))
             found (citation)
    WHERE NOT is_act
    GROUP BY ALL
), cases AS (
    SELECT numero AS case_number, processo_id, data_formacao,
           count(*) OVER (PARTITION BY numero) AS cases
    FROM processo
    QUALIFY row_number() OVER (PARTITION BY numero ORDER BY processo_id) = 1
)
SELECT mentions.*, coalesce(cases, 0) AS cases, processo_id,
       (dia - data_formacao::DATE)::INT AS days_since_opening,
       row_number() OVER (PARTITION BY case_number ORDER BY dia, edicao_id, act_no) = 1 AS is_first
FROM mentions LEFT JOIN cases USING (case_number)
