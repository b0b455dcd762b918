WITH
-- include: shared/moves.sql
, pairs AS (
    SELECT from_area_id, to_area_id, count(*) AS moves, count(DISTINCT processo_id) AS cases,
           count(*) FILTER (
               from_area_id <> to_area_id AND next_from = to_area_id AND next_to = from_area_id
           ) AS sent_back
    FROM (
        SELECT *, lead(from_area_id) OVER in_order AS next_from,
               lead(to_area_id) OVER in_order AS next_to
        FROM timed
        WINDOW in_order AS (PARTITION BY processo_id ORDER BY moved_at, move_id)
    )
    WHERE from_area_id IS NOT NULL AND to_area_id IS NOT NULL
    GROUP BY ALL
)
SELECT from_area_id, to_area_id, origin.sigla AS from_sigla, destination.sigla AS to_sigla, moves,
       cases, moves / sum(moves) OVER (PARTITION BY from_area_id) AS share, sent_back
FROM pairs
LEFT JOIN area origin ON origin.area_id = from_area_id
LEFT JOIN area destination ON destination.area_id = to_area_id
