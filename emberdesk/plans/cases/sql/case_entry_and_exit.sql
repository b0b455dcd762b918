WITH
-- include: shared/first_moves.sql
SELECT processo_id, to_area_id AS entry_area_id, moved_at AS entered_at,
       to_user_id AS entry_user_id,
       (SELECT min(moved_at) FROM departures d WHERE d.processo_id = a.processo_id) AS exited_at
FROM arrivals a
WHERE moved_at = (SELECT min(moved_at) FROM arrivals b WHERE b.processo_id = a.processo_id)
