WITH
-- include: shared/act_lines.sql
, postings AS (
    SELECT edicao_id, act_no, word, count(*) AS f,
           sum(count(*)) OVER (PARTITION BY edicao_id, act_no) AS act_words,
           sum(count(*)) OVER () AS all_words, count(*) OVER (PARTITION BY word) AS holders,
           (SELECT count(*) FROM act_lines WHERE is_act) AS acts
    FROM act_lines, unnest(regexp_extract_all(lower(strip_accents(line)), '[a-z0-9]+')) found (word)
    WHERE NOT is_act
    GROUP BY edicao_id, act_no, word
), terms AS (
    SELECT DISTINCT codigo, word
    FROM catalogo, unnest(regexp_extract_all(lower(strip_accents(nome)), '[a-z0-9]+')) found (word)
    WHERE tabela = 'tipo_processo'
), scores AS (
    SELECT codigo, edicao_id, act_no, count(*)::INT AS matched_words,
           sum(ln(1 + (acts - holders + 0.5) / (holders + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * act_words / (all_words / acts)))) AS score
    FROM terms JOIN postings USING (word)
    GROUP BY ALL
)
SELECT codigo,
       row_number() OVER (PARTITION BY codigo ORDER BY round(score, 6) DESC, edicao_id, act_no)::INT
           AS position,
       edicao_id, act_no, matched_words, score
FROM scores
QUALIFY position <= 20
