WITH
-- include: shared/first_moves.sql
SELECT coalesce(a.processo_id, d.processo_id) AS processo_id,
       coalesce(a.to_area_id, d.from_area_id) AS area_id,
       a.move_id AS arrival_move_id, a.moved_at AS arrived_at, a.to_user_id AS receiver_id,
       d.move_id AS departure_move_id, d.moved_at AS departed_at
FROM arrivals a
FULL JOIN departures d ON d.processo_id = a.processo_id AND d.from_area_id = a.to_area_id
