WITH
-- include: shared/moves.sql
, runs AS (
    SELECT processo_id, status_processo_id, min(step) AS first_step, min(moved_at) AS valid_from,
           count(*) AS moves
    FROM (
        SELECT *, row_number() OVER (PARTITION BY processo_id ORDER BY moved_at, move_id) AS step,
               row_number() OVER (
                   PARTITION BY processo_id, status_processo_id ORDER BY moved_at, move_id
               ) AS step_in_status
        FROM timed
    )
    GROUP BY processo_id, status_processo_id, step - step_in_status
)
SELECT processo_id, row_number() OVER in_order AS version, status_processo_id, valid_from,
       lead(valid_from) OVER in_order AS valid_to, moves, valid_to IS NULL AS is_current
FROM runs
WINDOW in_order AS (PARTITION BY processo_id ORDER BY first_step)
