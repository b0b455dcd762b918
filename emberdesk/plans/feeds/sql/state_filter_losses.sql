WITH
-- include: shared/lines.sql
SELECT feed, estado, count(*) AS lines, count(DISTINCT (lat, lon, data)) AS distinct_keys,
       count(DISTINCT (lat, lon, data)) FILTER (is_carried IS NULL) AS lost_keys
FROM keyed
LEFT JOIN (SELECT DISTINCT lat, lon, data, true AS is_carried FROM counted) USING (lat, lon, data)
WHERE estado <> 'BAHIA' AND trim(upper(strip_accents(estado)), ' ') = 'BAHIA'
GROUP BY ALL
