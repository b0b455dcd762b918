WITH
-- include: ../../plans/cases/sql/shared/moves.sql
SELECT processo_id, count(*) OVER whole_case AS moves, move_id AS last_move_id, moved_at AS last_at,
       to_area_id AS area_id, to_user_id AS user_id, status_processo_id,
       min(moved_at) FILTER (to_unit) OVER whole_case AS first_unit_at
FROM timed
WINDOW whole_case AS (PARTITION BY processo_id)
QUALIFY row_number() OVER (whole_case ORDER BY moved_at DESC, move_id DESC) = 1
