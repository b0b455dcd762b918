WITH
-- include: shared/named_moves.sql
SELECT processo_id, recency, moved_at AS previous_at, status AS previous_status,
       from_user AS previous_user, from_area AS previous_area
FROM named
WHERE recency > 1 AND from_area NOT IN ('ATEND', 'SYS')
QUALIFY recency = min(recency) OVER (PARTITION BY processo_id)
