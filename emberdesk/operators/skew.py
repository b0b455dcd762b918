"""Skewed key detection, skew-aware joins and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberdesk.session import (
    MAX_BROADCAST_ROWS,
    MAX_TASK_ROWS,
    MIN_HOT_KEY_ROWS,
    shuffle_partition_count,
)
from emberdesk.storage import checkpoint_with_metrics

SLICE_BOUNDARIES = "_fences"

_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame | None:
    """Return the keys that would fill about half a shuffle task or more, or ``None`` if none do.

    Each key has a ``_fences`` array of ascending ``order`` values, the boundaries that split its
    rows into similarly sized slices. Boundaries come from a sample of at most about a million
    rows and total at most about ``_MAX_SLICES``, so the result can be broadcast regardless of
    input size. The result is materialized, so every plan that uses it sees the same boundaries.

    ``count`` is the row count, if already known.
    """
    return estimate_key_skew(df, keys, order, count)[0]


def estimate_key_skew(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int | None
) -> tuple[DataFrame | None, int]:
    """Return the skewed keys and the row count, estimated from the same sample if not given."""
    spark = df.sparkSession
    skew_threshold = MIN_HOT_KEY_ROWS.of(spark)
    if count is not None and count < skew_threshold:
        return None, count

    # Scan the input only once, sampling at the rate required by the smallest slice size.
    min_slice_rows = max(skew_threshold // 2, 1)
    stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
    sort_key = F.struct(*order) if order else F.lit(0)
    sample, metrics = checkpoint_with_metrics(
        df.select(*keys, sort_key.alias("_position")).sample(
            stride / min_slice_rows, seed=0
        )
    )
    if count is None:
        count = metrics["rows"] * min_slice_rows // stride
    if metrics["rows"] < 2 * stride:
        return None, count

    num_slices = min(
        shuffle_partition_count(spark, count) * _SLICES_PER_TASK, _MAX_SLICES
    )
    skewed_keys = (
        sample.sample(min(num_slices * stride / metrics["rows"], 1.0), seed=1)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_sample"))
        .where(F.size("_sample") >= 2 * stride)
        .select(
            *keys,
            F.filter("_sample", lambda _, i: (i > 0) & (i % stride == 0)).alias(
                SLICE_BOUNDARIES
            ),
        )
    )
    collected = skewed_keys.toArrow()
    return (
        spark.createDataFrame(collected, skewed_keys.schema)
        if collected.num_rows
        else None
    ), count


def join_skew_metadata(
    df: DataFrame, metadata: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join ``metadata`` (one row per skewed key or slice) on null-safe keys."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    renamed = F.broadcast(metadata.withColumnsRenamed(aliases))
    return df.join(renamed, join_conditions, "left").drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``left`` to an unskewed ``right`` of any size.

    Rows of each skewed key are spread across several salt values, and only that key's rows in
    ``right`` are replicated per salt. Full outer joins are not supported. If ``left`` is expensive
    to sample, pass a cheaper DataFrame with roughly the same skewed keys as ``skewed_like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "right"):
        raise ValueError(f"a {how} join cannot be salted")
    if how == "right" and skewed_like is not None:
        raise ValueError("a right join has to sample its own rows")
    keys = list(keys)
    skewed_keys = find_skewed_keys(left if skewed_like is None else skewed_like, keys)
    if skewed_keys is None:
        return left.join(right, keys, how)

    skewed_keys = skewed_keys.select(
        *keys, (F.size(SLICE_BOUNDARIES) + 1).alias("_salts")
    )
    num_salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_left = join_skew_metadata(left, skewed_keys, keys).select(
        *left.columns,
        F.pmod(F.xxhash64(*left.columns), num_salts).cast("int").alias("_salt"),
        F.lit(True).alias("_is_dealt"),
    )
    replicated_right = right.join(F.broadcast(skewed_keys), keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted_left.join(replicated_right, [*keys, "_salt"], how)
    if how == "right":
        # A skewed key always exists on the left, so an empty salt must not yield an unmatched row.
        joined = joined.where(F.col("_is_dealt") | F.col("_salts").isNull())
    return joined.drop("_salt", "_salts", "_is_dealt")


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    right_count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``right`` of at most ``right_count`` rows: broadcast if small, else salt."""
    if right_count <= MAX_BROADCAST_ROWS.of(left.sparkSession):
        return left.join(F.broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how)


def repartition_by_row_count(
    df: DataFrame, count: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys`` before sorting or grouping about ``count`` narrow rows.

    The partition count scales with the row count to keep task size bounded. Adaptive query
    execution would not do this: it only coalesces partitions, based on compressed shuffle size.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    if count <= MAX_TASK_ROWS.of(spark):
        return repartition(*keys)
    return repartition(shuffle_partition_count(spark, count), *keys)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if the input has too few splits to use every core."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Count in the JVM, since fetching a large table's file names takes one Py4J call per file.
    num_files = len(df._jdf.inputFiles())
    input_bytes = (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    num_splits = (
        input_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_cores, *keys)
        if max(num_files, num_splits) < num_cores
        else df
    )
