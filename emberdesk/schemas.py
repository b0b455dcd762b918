"""DDL schemas for the source tables."""

SCHEMAS = {
    # Raw feed files as delivered.
    "foco_arquivo": """
        arquivo_id bigint, feed string, periodo string, nome string,
        recebido_em timestamp_ntz, conteudo binary""",
    # Feed lines, already split into raw string fields.
    "foco_linha": """
        linha_id bigint, feed string, periodo string, recebido_em timestamp_ntz,
        lat string, lon string, data_hora_gmt string, satelite string, municipio string,
        estado string, pais string, bioma string""",
    # Stored fire detections.
    "foco_calor": """
        id bigint, lat decimal(10,6), lon decimal(10,6), data timestamp_ntz, satelite string,
        pais string, estado string, municipio string, bioma string,
        geom struct<srid: int, x: double, y: double>""",
    # Case transfers.
    "movimento_processo": """
        move_id bigint, processo_id string, data_hora timestamp_ntz,
        area_usuario_inicio_id string, area_usuario_destino_id string,
        usuario_inicio_id string, usuario_destino_id string, status_processo_id string,
        fim_da_fila int, excluido int""",
    # Cases.
    "processo": """
        processo_id string, numero string, descricao string, data_formacao timestamp_ntz,
        municipio_id string, familia_processo_id string, grupo_tipo_processo_id string,
        tipo_processo_id string""",
    # The case-client bridge table, clients, and their postal codes.
    "processo_cliente": "processo_id string, cliente_id string, gerador_acao string",
    "cliente": "cliente_id string, cep_id string",
    "cep": "cep_id string, municipio_id string, uf_id string",
    # General and state-specific municipality reference tables.
    "municipio": "municipio_id string, uf_id string, municipio string",
    "municipio_ba": "municipio_id string, uf_id string, municipio string",
    # Organizational areas of the office.
    "area": "area_id string, area string, sigla string",
    # Name lookups for users, statuses, families, groups and types, one per ``tabela`` value.
    "catalogo": "tabela string, codigo string, nome string",
    # Gazette editions as listed by the publisher, and their page deliveries.
    "diario_edicao": "edicao_id bigint, dia date, caderno string, paginas int",
    "diario_pagina": """
        pagina_id bigint, edicao_id bigint, pagina int, recebido_em timestamp_ntz, texto string""",
    # Satellite scenes, each with a STAC item and a GeoTIFF file.
    "cena": "cena_id bigint, publicada_em timestamp_ntz, item string, conteudo binary",
}
