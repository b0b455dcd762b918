"""Lookup joins that resolve codes to names. Row counts are preserved; unknown codes yield null.

Lookup tables are broadcast when small enough. Tables that grow with the number of cases use
salted joins, since the data may be skewed toward one client or postal code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.skew import salted_join
from emberdesk.plans.cases.moves import CASE_KEY
from emberdesk.sources.tables import SourceTables

# Report placeholder for cases filed without a municipality.
NO_MUNICIPALITY = "Sem registro no banco"


def catalog_names(tables: SourceTables, list_name: str) -> DataFrame:
    """Return the code-to-name lookup for one catalog list."""
    return (
        tables.lookup("catalogo")
        .where(F.col("tabela") == list_name)
        .select("codigo", "nome")
    )


def area_acronyms(tables: SourceTables) -> DataFrame:
    """Return the ID-to-acronym lookup for areas."""
    return tables.lookup("area").select("area_id", "sigla")


def state_municipalities(municipalities: DataFrame, state_code: str) -> DataFrame:
    """Return the municipality IDs and names for one state."""
    return municipalities.where(F.col("uf_id") == state_code).select(
        "municipio_id", "municipio"
    )


def with_names(rows: DataFrame, names: DataFrame, **code_columns: str) -> DataFrame:
    """Left-join the (code, name) lookup ``names`` once per ``new_column="code column"`` pair."""
    for new_column, join_key in code_columns.items():
        rows = rows.join(names.toDF(join_key, new_column), join_key, "left")
    return rows


def enrich_moves(moves: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``from_area``, ``to_area``, ``from_user``, ``to_user`` and ``status`` labels."""
    areas = area_acronyms(tables)
    users = catalog_names(tables, "usuario")
    moves = with_names(moves, areas, from_area="from_area_id", to_area="to_area_id")
    moves = with_names(moves, users, from_user="from_user_id", to_user="to_user_id")
    return with_names(
        moves, catalog_names(tables, "status_processo"), status="status_processo_id"
    )


def municipality_label(
    municipality_id: Column, preferred_name: Column, fallback_name: Column
) -> Column:
    """Coalesce the state-specific and general names, or return a placeholder if the ID is null."""
    return F.when(municipality_id.isNull(), NO_MUNICIPALITY).otherwise(
        F.coalesce(preferred_name, fallback_name)
    )


def lookup_municipality(
    cases: DataFrame, tables: SourceTables, state_code: str
) -> DataFrame:
    """Add ``case_municipality`` by looking up ``municipio_id`` within the state."""
    state_lookup = state_municipalities(tables.lookup("municipio_ba"), state_code)
    general_lookup = state_municipalities(tables.lookup("municipio"), state_code)
    cases = with_names(cases, state_lookup, _own="municipio_id")
    cases = with_names(cases, general_lookup, _general="municipio_id")
    label = municipality_label(F.col("municipio_id"), F.col("_own"), F.col("_general"))
    return cases.withColumn("case_municipality", label).drop("_own", "_general")


def enrich_cases(tables: SourceTables, state_code: str) -> DataFrame:
    """Return all cases enriched with family, group, type and municipality names."""
    cases = lookup_municipality(tables["processo"], tables, state_code)
    for column, list_name in (
        ("case_family", "familia_processo"),
        ("case_group", "grupo_tipo_processo"),
        ("case_type", "tipo_processo"),
    ):
        cases = with_names(
            cases, catalog_names(tables, list_name), **{column: f"{list_name}_id"}
        )
    return cases.select(
        CASE_KEY,
        F.col("numero").alias("case_number"),
        "case_family",
        "case_group",
        "case_type",
        F.col("descricao").alias("description"),
        F.col("data_formacao").alias("opened_at"),
        "case_municipality",
    )


def attach_case_lookups(
    entries: DataFrame, tables: SourceTables, state_code: str
) -> DataFrame:
    """Enrich entries with case attributes and the names of the entry area and recipient."""
    entries = with_names(
        entries,
        tables.lookup("area").select("area_id", "area"),
        entry_area="entry_area_id",
    )
    entries = with_names(entries, area_acronyms(tables), entry_acronym="entry_area_id")
    entries = with_names(
        entries, catalog_names(tables, "usuario"), entry_user="entry_user_id"
    )
    return entries.join(enrich_cases(tables, state_code), CASE_KEY, "left")


def with_client_location(client_links: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``client_municipality`` and ``client_state`` by looking up the client's postal code.

    Both come from the municipality table, so both are null if the postal code has a state but
    no matching municipality.
    """
    municipalities = tables.lookup("municipio").select(
        "municipio_id",
        "uf_id",
        F.col("municipio").alias("client_municipality"),
        F.col("uf_id").alias("client_state"),
    )
    postal_codes = (
        tables["cep"]
        .join(municipalities, ["municipio_id", "uf_id"])
        .drop("municipio_id", "uf_id")
    )
    clients = salted_join(tables["cliente"], postal_codes, ["cep_id"]).drop("cep_id")
    return salted_join(
        client_links,
        clients,
        ["cliente_id"],
        "left",
        skewed_like=tables["processo_cliente"],
    )
