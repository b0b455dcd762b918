WITH
-- include: ../../plans/cases/sql/shared/moves.sql
SELECT move_id, processo_id, to_area_id AS area_id, moved_at + INTERVAL 720 HOUR AS due_at,
       lead(moved_at) OVER (PARTITION BY processo_id ORDER BY moved_at, move_id) AS resolved_at
FROM timed
WHERE moved_at < TIMESTAMP '2025-10-20'
QUALIFY to_unit AND coalesce(resolved_at, TIMESTAMP '2025-10-20') > due_at
