WITH
-- include: shared/lines.sql
SELECT linha_id, verdict, lat, lon, data FROM judged
