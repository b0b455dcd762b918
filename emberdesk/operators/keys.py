"""DataFrame operators for deduplicating by key and assigning sequential ids."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.session import MAX_BROADCAST_ROWS
from emberdesk.storage import checkpoint

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by`` (nulls first).

    Partial aggregation emits one row per key per task, so skewed keys are safe. The row itself is
    the sort key, which avoids shuffling any column twice. The remaining columns break ties.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*sort_cols)).alias("_first"))
        .select(*keys, "_first.*")
        .select(*df.columns)
    )


def new_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``.

    ``batch_size`` is the row count of ``batch``. An anti join cannot broadcast its left side, so
    for a small batch a broadcast semi join first filters ``existing`` without shuffling it.
    """
    keys = list(keys)
    existing = existing.select(*keys)
    if batch_size <= MAX_BROADCAST_ROWS.of(batch.sparkSession):
        existing = existing.join(F.broadcast(batch.select(*keys)), keys, "left_semi")
    return batch.join(existing, keys, "left_anti")


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], after: int = 0
) -> tuple[DataFrame, int]:
    """Add a sequential ``id`` ordered by ``order_by``, starting at ``after + 1``.

    Returns the numbered DataFrame and its row count. Rows are globally sorted and checkpointed so
    that ids are stable across task retries. Only one count per partition is collected and
    broadcast.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id() % 2**_ROW_BITS,
            }
        )
    )
    partition_sizes = dict(sorted(sorted_df.groupBy("_partition").count().collect()))
    offsets = list(accumulate(partition_sizes.values(), initial=after + 1))
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_partition": pa.array(partition_sizes, pa.int32()),
                "_first": pa.array(offsets[:-1], pa.int64()),
            }
        )
    )
    numbered_df = sorted_df.join(F.broadcast(offsets_df), "_partition").select(
        (F.col("_first") + F.col("_row")).alias("id"), *df.columns
    )
    return numbered_df, sum(partition_sizes.values())
