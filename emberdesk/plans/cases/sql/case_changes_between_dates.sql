WITH
-- include: shared/moves.sql
, states AS (
    FROM timed JOIN (VALUES (DATE '2025-01-01'), (DATE '2025-10-20')) dates (day) ON moved_at < day
    QUALIFY row_number()
        OVER (PARTITION BY processo_id, day ORDER BY moved_at DESC, move_id DESC) = 1
)
SELECT n.processo_id, if(o.move_id IS NULL, 'new', 'changed') AS change,
       o.to_area_id AS old_area_id, n.to_area_id AS new_area_id,
       o.to_user_id AS old_user_id, n.to_user_id AS new_user_id,
       o.status_processo_id AS old_status_id, n.status_processo_id AS new_status_id
FROM states n
LEFT JOIN states o ON o.processo_id = n.processo_id AND o.day < n.day
WHERE n.day = DATE '2025-10-20' AND (
    o.move_id IS NULL OR old_area_id IS DISTINCT FROM new_area_id
    OR old_user_id IS DISTINCT FROM new_user_id OR old_status_id IS DISTINCT FROM new_status_id
)
