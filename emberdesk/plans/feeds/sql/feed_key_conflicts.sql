WITH
-- include: shared/lines.sql
, losses AS (
    SELECT DISTINCT lat, lon, data, satelite AS lost_satelite,
           first(satelite) OVER (PARTITION BY lat, lon, data ORDER BY linha_id) AS kept_satelite
    FROM counted WHERE satelite IS NOT NULL
)
SELECT kept_satelite, lost_satelite, count(*) AS lost_keys, min(data) AS first_at,
       max(data) AS last_at
FROM losses
WHERE kept_satelite <> lost_satelite
GROUP BY ALL
