WITH
-- include: shared/act_lines.sql
SELECT edicao_id, act_no, dia, publication_no, issuer, split_part(heading, ' ', 1) AS kind,
       split_part(heading, ' ', 3) AS number, min(pagina) AS first_page, max(pagina) AS last_page,
       count(*) - 1 AS body_lines, sum(if(is_act, 0, length(line)))::BIGINT AS body_characters
FROM act_lines
GROUP BY ALL
