SELECT processo_id, case_number, case_family, case_group, case_type, description, opened_at,
       case_municipality, entered_at, area.area AS entry_area, area.sigla AS entry_acronym,
       receiver.nome AS entry_user, current_at, current_from_user, current_from_area,
       current_status, current_to_user, current_to_area, exited_at, client_municipality,
       client_state, previous_at, previous_status, previous_user, previous_area
FROM (
    -- include: case_entry_and_exit.sql
) entry
LEFT JOIN (
    -- include: case_current_status.sql
) flagged USING (processo_id)
LEFT JOIN (
    -- include: case_catalog.sql
) described USING (processo_id)
LEFT JOIN (
    -- include: case_primary_client.sql
) client USING (processo_id)
LEFT JOIN (
    -- include: case_previous_status.sql
) earlier USING (processo_id)
LEFT JOIN area ON area.area_id = entry_area_id
LEFT JOIN catalogo receiver ON receiver.tabela = 'usuario' AND receiver.codigo = entry_user_id
