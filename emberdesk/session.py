"""Recommended SparkSession settings and the configurable size thresholds used by operators."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Streaming state is never evicted, so it must be stored on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when the next step could have reused their partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache is too small to reuse classes across loads or micro-batches.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_STORE_SETTINGS,
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("emberdesk")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def defaults_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def shuffle_partition_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the configured shuffle partition count, or more if ``row_count`` requires it."""
    min_partitions = math.ceil(row_count / MAX_TASK_ROWS.of(spark))
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions)


@dataclass(frozen=True)
class Threshold:
    """A size at which an operator switches strategy. Results differ by rounding at most."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Keys with fewer rows are not worth splitting as hot keys, regardless of their share of the data.
MIN_HOT_KEY_ROWS = Threshold("spark.emberdesk.minHeavyRows", 50_000)

# Row limit for a task's sort or aggregation. Shuffles add partitions to stay within it.
MAX_TASK_ROWS = Threshold("spark.emberdesk.maxTaskRows", 1_000_000)

# Tables with more rows use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = Threshold("spark.emberdesk.maxBroadcastRows", 200_000)

# Name lookup tables larger than this on disk are not explicitly broadcast.
MAX_BROADCAST_BYTES = Threshold("spark.emberdesk.maxBroadcastBytes", 8 * 1024 * 1024)

# Spatiotemporal cells with more points are searched using a bounding-box tree.
MAX_CELL_POINTS = Threshold("spark.emberdesk.maxCellPoints", 1_024)

# Number of points per leaf of the bounding-box tree.
LEAF_POINTS = Threshold("spark.emberdesk.leafPoints", 64)

# Maximum number of graph edges that one task holds in memory.
MAX_TASK_EDGES = Threshold("spark.emberdesk.maxTaskLinks", 500_000)

# Maximum number of unknowns in a linear system that one task solves directly.
MAX_TASK_UNKNOWNS = Threshold("spark.emberdesk.maxTaskUnknowns", 3_000)

# Text files are read in blocks of this many bytes.
BLOCK_BYTES = Threshold("spark.emberdesk.blockBytes", 8 * 1024 * 1024)


def is_broadcastable(spark: SparkSession, metrics: Mapping[str, int]) -> bool:
    """Return whether a table's measured ``rows`` and ``bytes`` are within the broadcast limits."""
    within_row_limit = metrics["rows"] <= MAX_BROADCAST_ROWS.of(spark)
    return within_row_limit and metrics["bytes"] <= MAX_BROADCAST_BYTES.of(spark)
