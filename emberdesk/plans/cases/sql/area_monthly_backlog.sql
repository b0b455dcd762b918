WITH
-- include: shared/moves.sql
, changes AS (
    SELECT to_area_id, date_trunc('month', moved_at)::DATE AS month,
           lag(to_area_id) OVER (PARTITION BY processo_id ORDER BY moved_at, move_id) AS held_by
    FROM routed WHERE moved_at < DATE '2025-11-01'
    QUALIFY held_by IS DISTINCT FROM to_area_id
),
calendar AS (
    SELECT area_id,
           unnest(generate_series(first, DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT to_area_id AS area_id, min(month) AS first FROM changes GROUP BY ALL)
),
flows AS (
    SELECT *,
           (SELECT count(*) FROM changes WHERE to_area_id = area_id AND month = c.month)
               AS arrivals,
           (SELECT count(*) FROM changes WHERE held_by = area_id AND month = c.month) AS departures
    FROM calendar c
)
SELECT *, sum(arrivals - departures) OVER (PARTITION BY area_id ORDER BY month)::BIGINT AS backlog
FROM flows
