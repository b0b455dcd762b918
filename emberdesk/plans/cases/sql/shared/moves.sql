unit AS (
    SELECT unnest(['0025', '0054', '0085', '0198', '0199', '0200', '0278', '0279']) AS area_id
),
moves AS (
    SELECT move_id, processo_id, data_hora AS moved_at, status_processo_id, fim_da_fila, excluido,
           area_usuario_inicio_id AS from_area_id, area_usuario_destino_id AS to_area_id,
           usuario_inicio_id AS from_user_id, usuario_destino_id AS to_user_id,
           area_usuario_inicio_id IN (FROM unit) AS from_unit,
           area_usuario_destino_id IN (FROM unit) AS to_unit
    FROM movimento_processo
),
live AS (FROM moves WHERE processo_id <> '' AND excluido <> 1),
timed AS (FROM live WHERE moved_at IS NOT NULL),
routed AS (FROM timed WHERE to_area_id IS NOT NULL)
