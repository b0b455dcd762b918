WITH
-- include: shared/moves.sql
, marked AS (
    SELECT *, (processo_id, from_area_id, to_area_id, from_user_id, to_user_id, status_processo_id)
               AS hand_over,
           coalesce(
               epoch_us(moved_at) - lag(epoch_us(moved_at))
                   OVER (PARTITION BY hand_over ORDER BY moved_at, move_id) <= 60000000,
               false
           ) AS is_repeat
    FROM timed
)
SELECT move_id, processo_id,
       last_value(if(is_repeat, NULL, move_id) IGNORE NULLS) OVER so_far AS original_move_id,
       epoch(moved_at - max(if(is_repeat, NULL, moved_at)) OVER so_far) AS seconds_after
FROM marked
WINDOW so_far AS (PARTITION BY hand_over ORDER BY moved_at, move_id)
QUALIFY is_repeat
