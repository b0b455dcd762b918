WITH
-- include: shared/moves.sql
, owned AS (
    SELECT cliente_id, processo_id, data_formacao, bool_or(gerador_acao = '1') AS is_caused,
           processo_id IN (SELECT processo_id FROM moves WHERE to_unit) AS reached_unit
    FROM processo_cliente LEFT JOIN processo USING (processo_id)
    WHERE processo_id <> '' AND cliente_id <> ''
    GROUP BY cliente_id, processo_id, data_formacao
),
paced AS (
    SELECT *, data_formacao::DATE - lag(data_formacao::DATE)
        OVER (PARTITION BY cliente_id, reached_unit ORDER BY data_formacao) AS pause
    FROM owned
)
SELECT cliente_id, count(*) AS cases, count(*) FILTER (is_caused) AS caused_cases,
       count(*) FILTER (reached_unit) AS unit_cases, min(data_formacao) AS first_opened_at,
       max(data_formacao) AS last_opened_at,
       count(*) FILTER (reached_unit AND pause <= 365) > 0 AS is_repeat
FROM paced
GROUP BY cliente_id
