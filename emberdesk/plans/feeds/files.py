"""Standalone jobs for each ingestion step: download, extract, inspect and read feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.cells import null_if_missing
from emberdesk.plans.feeds.deliveries import (
    expected_member,
    open_deliveries,
    scan_feeds,
)
from emberdesk.sinks.table import Table
from emberdesk.sources.feeds import FEED_COLUMNS, YEARLY, is_feed
from emberdesk.sources.landing import (
    FETCH_TIMEOUT_S,
    extract_zip_member,
    fetch_files,
    land_files,
)
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, new_scratch_path


def fetch_feed_files(
    manifest: DataFrame, *, target: str, timeout_s: float = FETCH_TIMEOUT_S
) -> DataFrame:
    """Download the files in a manifest (``arquivo_id``, ``nome``, ``url``) to a landing directory.

    A failed download does not affect the others; its error is recorded in the ``downloads``
    table under ``target``. Reruns skip files that are already downloaded.
    """
    status = F.when(F.isnull("path"), "failed").otherwise("fetched")
    results = fetch_files(manifest, f"{target}/files", timeout_s).withColumn(
        "status", status
    )
    downloads = Table(manifest.sparkSession, f"{target}/downloads").replace(results)
    return downloads.select("arquivo_id", "nome", "status", "size_bytes", "sha256")


def extract_yearly_archives(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Extract each yearly archive's CSV to ``<arquivo_id>/<name>`` and report invalid archives."""
    archives = SourceTables(spark, source)["foco_arquivo"].where(is_feed(YEARLY))
    landed = land_files(archives, new_scratch_path(spark, "archives"))
    output_dir = target or new_scratch_path(spark, "unpacked")
    return checkpoint(
        extract_zip_member(landed, expected_member(), output_dir).select(
            "arquivo_id", "periodo", "status", "member", "size_bytes", "sha256"
        )
    )


def inspect_feed_files(spark: SparkSession, source: str) -> DataFrame:
    """Report each delivered CSV's encoding, missing required columns and extra columns."""
    files = open_deliveries(SourceTables(spark, source)["foco_arquivo"])
    return files.where(F.isnotnull("path")).select(
        "arquivo_id",
        "feed",
        "encoding",
        F.array_join("missing_columns", ",").alias("missing_columns"),
        F.array_join("extra_columns", ",").alias("extra_columns"),
        F.isnull("problem").alias("loadable"),
    )


def scan_feed_files(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write all feed lines to one raw nationwide table, with their file id and line number."""
    lines = scan_feeds(open_deliveries(SourceTables(spark, source)["foco_arquivo"]))
    feed_cols = [null_if_missing(F.col(name)).alias(name) for name in FEED_COLUMNS]
    raw_table = Table(spark, target or new_scratch_path(spark, "raw_lines"))
    return raw_table.replace(lines.select("arquivo_id", "line_no", "feed", *feed_cols))
