"""Data quality checks for case record issues that would distort the routing report."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import STATE_CODE
from emberdesk.functions.times import SECOND, elapsed
from emberdesk.operators.timeline import (
    Timeline,
    following,
    previous,
    running_max,
    running_min,
)
from emberdesk.plans.cases.lookups import state_municipalities
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    MOVE_ORDER,
    case_timeline,
    filter_active_moves,
    read_moves,
    filter_timed_moves,
)
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import create_literal_df

# Source table -> foreign key column -> name of the lookup it references.
FOREIGN_KEYS = {
    "movimento_processo": {
        "processo_id": "processo",
        "area_usuario_inicio_id": "area",
        "area_usuario_destino_id": "area",
        "usuario_inicio_id": "catalogo.usuario",
        "usuario_destino_id": "catalogo.usuario",
        "status_processo_id": "catalogo.status_processo",
    },
    "processo": {
        "familia_processo_id": "catalogo.familia_processo",
        "grupo_tipo_processo_id": "catalogo.grupo_tipo_processo",
        "tipo_processo_id": "catalogo.tipo_processo",
        "municipio_id": "state_municipality",
    },
    "processo_cliente": {"processo_id": "processo", "cliente_id": "cliente"},
    "cliente": {"cep_id": "cep"},
    "cep": {"municipio_id": "municipio"},
}


def movement_log_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find cases with invalid current flags, custody chain breaks, or backdated or untimed moves."""
    moves = case_timeline(filter_active_moves(read_moves(spark, source))).annotate(
        held_by=previous("to_area_id"),
        next_move_id=following("move_id"),
        first_recorded_since=running_min("move_id", backwards=True),
    )
    is_flagged = F.col("fim_da_fila") == 1
    # Timestamp ties are sorted in insertion order, so a later row with a lower id has a later time.
    is_backdated = F.isnotnull("moved_at") & (
        F.col("first_recorded_since") < F.col("move_id")
    )
    flag_count = F.count_if(is_flagged)
    last_is_flagged = F.count_if(is_flagged & F.isnull("next_move_id")) > 0
    issue_count = F.col("chain_breaks") + F.col("backdated") + F.col("untimed")
    return (
        moves.rows.groupBy(CASE_KEY)
        .agg(
            F.count("*").alias("moves"),
            flag_count.alias("flagged"),
            ((flag_count > 0) & ~last_is_flagged).alias("stale_flag"),
            F.count_if(F.col("from_area_id") != F.col("held_by")).alias("chain_breaks"),
            F.count_if(is_backdated).alias("backdated"),
            F.count_if(F.isnull("moved_at")).alias("untimed"),
        )
        .where((F.col("flagged") != 1) | F.col("stale_flag") | (issue_count > 0))
    )


def repeated_movements(
    spark: SparkSession, source: str, *, within_seconds: int = 60
) -> DataFrame:
    """Find moves duplicated within ``within_seconds`` and link each to the first in its run."""
    duplicate_key = [
        CASE_KEY,
        "from_area_id",
        "to_area_id",
        "from_user_id",
        "to_user_id",
        "status_processo_id",
    ]
    time_gap = F.col("moved_at") - F.col("before_at")
    starts_run = time_gap.isNull() | (
        time_gap > F.lit(timedelta(seconds=within_seconds))
    )
    return (
        Timeline.of(
            filter_timed_moves(read_moves(spark, source)), duplicate_key, MOVE_ORDER
        )
        .annotate(before_at=previous("moved_at"))
        .annotate(original=running_max(F.when(starts_run, F.struct(*MOVE_ORDER))))
        .rows.where(~starts_run)
        .select(
            "move_id",
            CASE_KEY,
            F.col("original.move_id").alias("original_move_id"),
            elapsed(F.col("original.moved_at"), F.col("moved_at"), SECOND).alias(
                "seconds_after"
            ),
        )
    )


def _collect_lookup_codes(tables: SourceTables, state_code: str) -> DataFrame:
    """Return one row per valid code, with its lookup name (``list``), ``scope`` and ``code``."""

    def select_codes(name: str, df: DataFrame, code_col: str) -> DataFrame:
        return df.select(F.lit(name), F.lit(""), code_col)

    entity_tables = ("processo", "area", "cliente", "cep")
    municipalities = tables["municipio_ba"].unionByName(tables["municipio"])
    in_state = state_municipalities(municipalities, state_code)
    lookups = [
        *[select_codes(name, tables[name], f"{name}_id") for name in entity_tables],
        select_codes("state_municipality", in_state, "municipio_id").distinct(),
        tables["catalogo"].select(
            F.concat(F.lit("catalogo."), "tabela"), F.lit(""), "codigo"
        ),
        tables["municipio"].select(F.lit("municipio"), "uf_id", "municipio_id"),
    ]
    return reduce(DataFrame.union, lookups).toDF("list", "scope", "code")


def _explode_foreign_keys(tables: SourceTables, table_name: str) -> DataFrame:
    """Unpivot a table to one row per source row and foreign key, in a single scan."""
    # The only scoped lookup is a postal code's municipality, which is resolved within its state.
    scope = F.col("uf_id") if table_name == "cep" else F.lit("")
    foreign_keys = [
        F.struct(
            F.lit(column).alias("source_column"),
            F.lit(target).alias("list"),
            F.col(column).alias("code"),
        )
        for column, target in FOREIGN_KEYS[table_name].items()
    ]
    return tables[table_name].select(
        F.lit(table_name).alias("source_table"),
        scope.alias("scope"),
        F.inline(F.array(*foreign_keys)),
    )


def case_reference_integrity(
    spark: SparkSession, source: str, *, state_code: str = STATE_CODE
) -> DataFrame:
    """Count null and orphaned values per foreign key. Both appear as blanks in the report."""
    tables = SourceTables(spark, source)
    fk_values = reduce(
        DataFrame.union, [_explode_foreign_keys(tables, name) for name in FOREIGN_KEYS]
    )
    valid_codes = _collect_lookup_codes(tables, state_code).withColumn(
        "is_known", F.lit(True)
    )
    is_orphan = F.isnotnull("code") & F.isnull("is_known")
    group_cols = ["source_table", "source_column"]
    foreign_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    counts = (
        fk_values.groupBy(*fk_values.columns)
        .count()
        .join(valid_codes, ["list", "scope", "code"], "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(F.isnull("code"), F.col("count")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_rows"),
            F.count_distinct(F.when(is_orphan, F.col("code"))).alias("orphan_values"),
        )
    )
    return (
        create_literal_df(spark, foreign_keys, *group_cols)
        .join(counts, group_cols, "left")
        .fillna(0)
    )
