-- include: moves.sql
, named AS (
    SELECT live.*,
           row_number() OVER (
               PARTITION BY processo_id ORDER BY moved_at DESC NULLS LAST, move_id DESC
           ) AS recency,
           origin.sigla AS from_area, destination.sigla AS to_area,
           sender.nome AS from_user, receiver.nome AS to_user, status.nome AS status
    FROM live
    LEFT JOIN area origin ON origin.area_id = from_area_id
    LEFT JOIN area destination ON destination.area_id = to_area_id
    LEFT JOIN catalogo sender ON sender.tabela = 'usuario' AND sender.codigo = from_user_id
    LEFT JOIN catalogo receiver ON receiver.tabela = 'usuario' AND receiver.codigo = to_user_id
    LEFT JOIN catalogo status
        ON status.tabela = 'status_processo' AND status.codigo = status_processo_id
)
