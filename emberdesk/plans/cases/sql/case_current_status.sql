WITH
-- include: shared/named_moves.sql
SELECT move_id, processo_id, moved_at AS current_at, from_user AS current_from_user,
       from_area AS current_from_area, status AS current_status, to_user AS current_to_user,
       to_area AS current_to_area
FROM named
WHERE fim_da_fila = 1
