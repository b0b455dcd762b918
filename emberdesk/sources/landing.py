"""Ingest delivered files into shared storage on the executors, isolating failures per file.

A deliveries DataFrame has one row per file: a unique ``arquivo_id``, the file name in ``nome``,
and either its bytes in ``conteudo`` or its location in ``url``. Files are written to
``<arquivo_id>/<name>`` to avoid name collisions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberdesk.operators.skew import ensure_parallelism
from emberdesk.session import BLOCK_BYTES, shuffle_partition_count
from emberdesk.sources import file_tasks
from emberdesk.storage import Location, checkpoint

FETCH_TIMEOUT_S = 300

_MAX_FILENAME_BYTES = 240

_LANDING_SCHEMA = "path string, size_bytes bigint, sha256 string, error string"


def share_out(work: DataFrame) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in one task."""
    spark = work.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return work.repartition(max(cores, min(shuffle_partition_count(spark), 4 * cores)))


def map_rows(
    df: DataFrame,
    action: Callable[..., dict],
    arguments: Sequence[Column],
    outcome: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``action`` for each file or block and add result columns with the ``outcome`` schema."""
    result_schema = StructType.fromDDL(outcome)
    retained_fields = [
        f for f in df.schema if f.name not in (*drop, *result_schema.names)
    ]
    retained_names = [f.name for f in retained_fields]
    argument_cols = {f"_argument_{i}": argument for i, argument in enumerate(arguments)}
    map_fn = partial(
        file_tasks.apply_to_rows,
        action=action,
        arguments=list(argument_cols),
        kept=retained_names,
        outcome=to_arrow_schema(result_schema),
    )
    input_df = df.withColumns(argument_cols).select(*retained_names, *argument_cols)
    return input_df.mapInArrow(
        map_fn, StructType(retained_fields + result_schema.fields)
    )


def sanitize_filename(name: Column) -> Column:
    """Sanitize an untrusted file name to prevent path traversal and work on any filesystem."""
    sanitized = F.regexp_replace(
        F.coalesce(name, F.lit("")), r"[/\\:\p{Cntrl}]|\A\.|\A\z", "-"
    )
    truncated = F.concat(
        F.lit("-"), F.right(sanitized, F.lit(_MAX_FILENAME_BYTES // 4))
    )
    return F.when(
        F.octet_length(sanitized) <= _MAX_FILENAME_BYTES, sanitized
    ).otherwise(truncated)


def _target_path(df: DataFrame, folder: str, name: Column) -> Column:
    root = Location(df.sparkSession, str(folder)).uri
    return F.concat_ws(
        "/", F.lit(root), F.col("arquivo_id").cast("string"), sanitize_filename(name)
    )


def fetch_files(
    manifest_df: DataFrame, folder: str, timeout_s: float = FETCH_TIMEOUT_S
) -> DataFrame:
    """Download each ``url``, adding ``path``, ``size_bytes`` and ``sha256``, or an ``error``.

    If the manifest already has a ``sha256``, files that do not match it are rejected.
    """
    expected_sha256 = (
        F.col("sha256")
        if "sha256" in manifest_df.columns
        else F.lit(None).cast("string")
    )
    arguments = [
        F.col("url"),
        _target_path(manifest_df, folder, F.col("nome")),
        F.lit(timeout_s),
        expected_sha256,
    ]
    results_df = map_rows(
        share_out(manifest_df),
        file_tasks.fetch,
        arguments,
        _LANDING_SCHEMA,
        drop=["url"],
    )
    # Downloads are non-deterministic, so checkpoint to prevent recomputation after a lost task.
    return checkpoint(results_df)


def land_files(deliveries_df: DataFrame, folder: str) -> DataFrame:
    """Write the bytes in ``conteudo`` to files, adding the same columns as ``fetch_files``."""
    arguments = [F.col("conteudo"), _target_path(deliveries_df, folder, F.col("nome"))]
    partitioned_df = ensure_parallelism(deliveries_df, "arquivo_id")
    return map_rows(
        partitioned_df, file_tasks.save, arguments, _LANDING_SCHEMA, drop=["conteudo"]
    )


def ingest_text_files(
    deliveries_df: DataFrame, member: Column, folder: str
) -> DataFrame:
    """Ingest files from URLs or bytes, extract ``member`` where set, and profile the text.

    Each file is handled by one task, in a single pass over its text. On failure, sets ``problem``
    (absent or bad_archive) and ``error``. On success, sets ``path``, ``is_utf8``, ``lines`` (the
    non-blank line count), ``first_line`` (the first non-blank line) and line-aligned ``blocks``.
    """
    source_col = "url" if "url" in deliveries_df.columns else "conteudo"
    arguments = [
        F.col(source_col),
        _target_path(deliveries_df, f"{folder}/delivered", F.col("nome")),
        member,
        _target_path(deliveries_df, f"{folder}/unpacked", member),
        F.lit(FETCH_TIMEOUT_S),
        F.lit(BLOCK_BYTES.of(deliveries_df.sparkSession)),
    ]
    result_schema = """
        problem string, error string, path string, is_utf8 boolean, lines bigint, first_line binary,
        blocks array<struct<block_start: bigint, block_bytes: bigint, lines_before: bigint>>"""
    partitioned_df = (
        share_out(deliveries_df)
        if source_col == "url"
        else ensure_parallelism(deliveries_df, "arquivo_id")
    )
    return map_rows(
        partitioned_df,
        file_tasks.receive_text,
        arguments,
        result_schema,
        drop=[source_col],
    )


def extract_zip_member(
    archives_df: DataFrame, member_suffix: Column, folder: str
) -> DataFrame:
    """Extract the first member whose path ends with ``member_suffix`` from each landed archive.

    The member is streamed to a file named after the suffix, which the landing columns then
    describe. Adds ``member`` (its path inside the archive) and ``status``: extracted, no_member,
    corrupt, or absent if the archive path or the suffix is null.
    """
    arguments = [
        F.col("path"),
        member_suffix,
        _target_path(archives_df, folder, member_suffix),
    ]
    result_schema = f"status string, member string, {_LANDING_SCHEMA}"
    return map_rows(archives_df, file_tasks.extract, arguments, result_schema)
