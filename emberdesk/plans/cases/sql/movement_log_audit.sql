WITH
-- include: shared/moves.sql
, placed AS (
    SELECT *, lag(to_area_id) OVER in_order AS held_by,
           lead(move_id) OVER in_order IS NULL AS is_last,
           max(moved_at) OVER (PARTITION BY processo_id ORDER BY move_id) AS latest_recorded
    FROM live
    WINDOW in_order AS (PARTITION BY processo_id ORDER BY moved_at NULLS FIRST, move_id)
)
SELECT processo_id, count(*) AS moves, count(*) FILTER (fim_da_fila = 1) AS flagged,
       flagged > 0 AND count(*) FILTER (fim_da_fila = 1 AND is_last) = 0 AS stale_flag,
       count(*) FILTER (from_area_id <> held_by) AS chain_breaks,
       count(*) FILTER (moved_at < latest_recorded) AS backdated,
       count(*) FILTER (moved_at IS NULL) AS untimed
FROM placed
GROUP BY processo_id
HAVING flagged <> 1 OR stale_flag OR chain_breaks > 0 OR backdated > 0 OR untimed > 0
