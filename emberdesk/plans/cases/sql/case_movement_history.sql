WITH
-- include: shared/named_moves.sql
SELECT move_id, processo_id, numero AS case_number, recency, moved_at, from_area, from_user,
       to_area, to_user, status
FROM named LEFT JOIN processo USING (processo_id)
