WITH
-- include: shared/moves.sql
, placed AS (
    SELECT *, count(*) FILTER (NOT to_unit) OVER in_order AS times_outside,
           lead(moved_at) OVER in_order AS next_at, lead(to_area_id) OVER in_order AS next_area_id
    FROM routed
    WINDOW in_order AS (PARTITION BY processo_id ORDER BY moved_at, move_id)
)
SELECT processo_id, row_number() OVER (PARTITION BY processo_id ORDER BY times_outside) AS visit_no,
       min(moved_at) AS entered_at, first(to_area_id ORDER BY moved_at, move_id) AS entry_area_id,
       count(*) AS moves, last(next_at ORDER BY moved_at, move_id) AS left_at,
       last(next_area_id ORDER BY moved_at, move_id) AS next_area_id
FROM placed
WHERE to_unit
GROUP BY processo_id, times_outside
