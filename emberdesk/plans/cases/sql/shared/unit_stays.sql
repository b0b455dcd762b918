-- include: moves.sql
, entries AS (
    FROM timed WHERE to_unit
    QUALIFY row_number() OVER (PARTITION BY processo_id ORDER BY moved_at, move_id) = 1
),
stays AS (
    SELECT e.processo_id, e.moved_at AS entered_at, min(later.moved_at) AS left_at
    FROM entries e
    LEFT JOIN timed later
        ON later.processo_id = e.processo_id AND NOT later.to_unit
        AND (later.moved_at, later.move_id) > (e.moved_at, e.move_id)
    GROUP BY ALL
)
