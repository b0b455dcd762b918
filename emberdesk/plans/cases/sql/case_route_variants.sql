WITH
-- include: shared/moves.sql
, cases AS (
    SELECT processo_id, epoch(max(moved_at) - min(moved_at)) / 86400 AS days,
           string_agg(to_area_id, '>' ORDER BY moved_at, move_id) FILTER (arrival = 1) AS route
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY processo_id, to_area_id ORDER BY moved_at, move_id
        ) AS arrival
        FROM routed
    )
    GROUP BY processo_id
)
SELECT route, count(*) AS cases, count(*) / sum(count(*)) OVER () AS share, avg(days) AS mean_days,
       min(processo_id) AS example_case
FROM cases
GROUP BY route
