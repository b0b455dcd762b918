WITH
-- include: shared/unit_stays.sql
, durations AS (
    SELECT familia_processo_id, coalesce(left_at < DATE '2025-10-20', false) AS has_left,
           (if(has_left, left_at::DATE, DATE '2025-10-20') - entered_at::DATE)::INT AS days
    FROM stays LEFT JOIN processo USING (processo_id)
    WHERE entered_at < DATE '2025-10-20'
),
steps AS (
    SELECT familia_processo_id, days, (
        SELECT count(*) FROM durations d
        WHERE d.familia_processo_id IS NOT DISTINCT FROM e.familia_processo_id AND d.days >= e.days
    ) AS at_risk, exits
    FROM (
        SELECT familia_processo_id, days, count(*) AS exits
        FROM durations WHERE has_left GROUP BY ALL
    ) e
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY familia_processo_id ORDER BY days)
              AS survival
FROM steps
