WITH
-- include: shared/lines.sql
, firsts AS (
    SELECT feed, lat, lon, data, [satelite, municipio, bioma] AS labels
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY feed, lat, lon, data ORDER BY linha_id) = 1
)
SELECT date_trunc('month', data)::DATE AS month, count(*) FILTER (m.feed IS NULL) AS daily_only,
       count(*) FILTER (d.feed IS NULL) AS monthly_only,
       count(*) FILTER (d.feed <> m.feed) AS in_both,
       count(*) FILTER (d.feed <> m.feed AND d.labels IS DISTINCT FROM m.labels) AS labels_differ,
       count(*) FILTER (is_stored IS NULL) AS not_stored
FROM (FROM firsts WHERE feed = 'diario') d
FULL JOIN (FROM firsts WHERE feed = 'mensal') m USING (lat, lon, data)
LEFT JOIN (SELECT DISTINCT lat, lon, data, true AS is_stored FROM foco_calor) USING (lat, lon, data)
GROUP BY ALL
