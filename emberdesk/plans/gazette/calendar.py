"""Track gazette completeness by comparing expected editions with received pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF, FIRST_GAZETTE_DAY
from emberdesk.operators.skew import broadcast_or_salted_join
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, checkpoint_with_metrics, new_scratch_path

EDITION_KEY = "edicao_id"
PAGE_KEY = (EDITION_KEY, "pagina")


def get_due_editions(tables: SourceTables, first_day: date, as_of: date) -> DataFrame:
    """Return editions dated from ``first_day`` (inclusive) to ``as_of`` (exclusive)."""
    is_due = (F.col("dia") >= F.lit(first_day)) & (F.col("dia") < F.lit(as_of))
    page_count = F.greatest("paginas", F.lit(0)).alias("paginas")
    return (
        tables["diario_edicao"]
        .where(is_due)
        .select(EDITION_KEY, "dia", "caderno", page_count)
    )


def get_received_pages(tables: SourceTables, editions: DataFrame) -> DataFrame:
    """Return the editions' received pages, each with its first arrival time and latest delivery id."""
    editions, metrics = checkpoint_with_metrics(editions.select(EDITION_KEY, "paginas"))
    received_pages = (
        tables["diario_pagina"]
        .where(F.isnotnull("texto") & (F.col("pagina") >= 1))
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("recebido_em").alias("arrived_at"),
            F.max("pagina_id").alias("pagina_id"),
        )
    )
    edition_pages = broadcast_or_salted_join(
        received_pages, editions, metrics["rows"], [EDITION_KEY]
    )
    return edition_pages.where(F.col("pagina") <= F.col("paginas")).drop("paginas")


def gazette_collection_calendar(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_GAZETTE_DAY,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Report the status of each day before ``as_of``: complete, partial, missed or no_edition.

    Overwrites the table at ``target`` with the missing pages, including their date and edition.
    """
    tables = SourceTables(spark, source)
    editions = get_due_editions(tables, first_day, as_of)
    page_numbers = F.when(F.col("paginas") > 0, F.sequence(F.lit(1), "paginas"))
    expected_pages = checkpoint(
        editions.select(
            "dia", EDITION_KEY, F.explode_outer(page_numbers).alias("pagina")
        ).join(get_received_pages(tables, editions), list(PAGE_KEY), "left")
    )
    is_missing = F.isnotnull("pagina") & F.isnull("pagina_id")
    missing_pages_table = Table(
        spark, target or new_scratch_path(spark, "missing_pages")
    )
    missing_pages_table.replace(
        expected_pages.where(is_missing).select("dia", *PAGE_KEY)
    )

    daily_summary = (
        expected_pages.groupBy("dia", EDITION_KEY)
        .agg(
            F.count("pagina").alias("due"),
            F.count_if(is_missing).alias("missing"),
            F.max("arrived_at").alias("arrived_at"),
        )
        .groupBy("dia")
        .agg(
            F.count("*").alias("editions"),
            F.count_if(F.col("missing") == 0).alias("complete_editions"),
            F.sum("due").alias("pages_due"),
            F.sum("missing").alias("pages_missing"),
            F.when(F.sum("missing") == 0, F.max("arrived_at")).alias("completed_at"),
        )
    )
    status = (
        F.when(F.isnull("editions"), "no_edition")
        .when(F.col("pages_missing") == 0, "complete")
        .when(F.col("pages_missing") == F.col("pages_due"), "missed")
        .otherwise("partial")
    )
    return (
        spark.range(0, (as_of - first_day).days, numPartitions=1)
        .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("dia"))
        .join(daily_summary, "dia", "left")
        .select("dia", status.alias("status"), *daily_summary.columns[1:])
        .fillna(0)
    )
