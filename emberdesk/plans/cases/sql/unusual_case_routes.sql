WITH
-- include: shared/moves.sql
, used AS (FROM routed WHERE from_area_id IS NOT NULL),
scored AS (
    SELECT processo_id,
           count(*) OVER (PARTITION BY from_area_id)
               - count(*) OVER (PARTITION BY from_area_id, processo_id) AS n,
           count(*) OVER (PARTITION BY from_area_id, to_area_id)
               - count(*) OVER (PARTITION BY from_area_id, to_area_id, processo_id) AS c,
           -ln((c + 1) / (n + (SELECT count(DISTINCT to_area_id) FROM used))) AS surprise
    FROM used
)
SELECT processo_id, count(*) AS moves, avg(surprise) AS mean_surprise,
       max(surprise) AS max_surprise, count(*) FILTER (c = 0) AS unseen_moves
FROM scored
GROUP BY processo_id
