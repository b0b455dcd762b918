-- include: moves.sql
, arrivals AS (
    FROM moves WHERE processo_id <> '' AND to_unit
    QUALIFY row_number() OVER (
        PARTITION BY processo_id, to_area_id ORDER BY moved_at NULLS FIRST, move_id
    ) = 1
),
departures AS (
    FROM moves WHERE processo_id <> '' AND from_unit AND NOT to_unit
    QUALIFY row_number() OVER (
        PARTITION BY processo_id, from_area_id ORDER BY moved_at NULLS FIRST, move_id
    ) = 1
)
