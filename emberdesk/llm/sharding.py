"""Partition documents with a k-d tree into shards of near-equal byte size, clustered by metadata.

Shard assignment uses only DataFrame operations and shuffles just a few numbers per document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from emberdesk.llm.columns import unique_column_name
from emberdesk.llm.groups import GroupStats, find_weighted_splits
from emberdesk.storage import stage_with_metrics, stage

# Bit layout of a position along an axis, from high to low: coordinate, text hash, id hash.
_COORDINATE_BITS = 16
_TEXT_BITS = 26
_ID_BITS = 20

# Duplicates of a text may be split across shards if they add more than this fraction of a shard.
_MAX_UNSPLIT_FRACTION = 1 / 8

# Maximum deviation from the optimal split point, as a fraction of the shard size.
_TOLERANCE = 1 / 1000

_MIN_BLOCKS, _BLOCK_ROWS = 64, 100_000


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def _text_crc32() -> Column:
    return F.zeroifnull(F.crc32(F.col("text").cast("binary")))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each document (``doc_id``, ``text``) to a shard, given ``shards`` or ``target_bytes``.

    ``dimensions`` are metadata columns, each min-max scaled over the corpus. Numeric values are
    log-scaled, other types are hashed, and nulls sort first. All nodes in a tree level are split at
    once, each along its widest dimension at the byte-weighted median (or, for an odd number of
    shards, at the quantile that balances them). Ties are broken by text hash, so even a very large
    source or language can be split evenly.

    Duplicate texts use the metadata of the copy with the smallest id and go to the same shard. A
    duplicate group is split only if it would skew the shards and a split point falls inside it.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``size``,
    ``text_crc32`` (0 for a null text), and zero-based ``shard`` and ``slot``. Slots are contiguous
    and ordered by a hash of the id. Some shards stay empty if there are too few documents. Other
    columns are not read. Empty input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    values = [
        _as_number(F.col(name), docs.schema[name].dataType) for name in dimensions
    ]
    axes = range(len(dimensions))
    points, corpus_stats = stage_with_metrics(
        docs.select(
            "doc_id",
            text_size("text").alias("weight"),
            _text_crc32().alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
            F.array(*values).alias("values"),
        ),
        size=F.zeroifnull(F.sum("weight")),
        largest=F.zeroifnull(F.max("weight")),
        **{f"low{axis}": F.zeroifnull(F.min(F.col("values")[axis])) for axis in axes},
        **{f"high{axis}": F.zeroifnull(F.max(F.col("values")[axis])) for axis in axes},
    )
    shards = shards or max(math.ceil(corpus_stats["size"] / target_bytes), 1)
    shard_bytes = corpus_stats["size"] / shards

    nodes = _root(points, corpus_stats, axes, shards)
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(stage(nodes), axes, shard_bytes * _TOLERANCE)
    assignments = nodes.select(
        "doc_id",
        F.col("weight").alias("size"),
        "text_crc32",
        F.col("key").alias("shard"),
    )
    return _with_slots(
        stage(assignments),
        max(_MIN_BLOCKS, corpus_stats["rows"] // shards // _BLOCK_ROWS),
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_path: str) -> None:
    """Write ``docs`` to the new directory ``output_path`` using the output of ``assign_shards``.

    Each shard is a Parquet partition ``shard=<n>`` sorted by ``slot``; existing columns with these
    names are replaced. Rows with the same id and text all use their lowest (shard, slot).
    """
    assignment_col = unique_column_name(docs, "place")
    first_assignments = assignments.groupBy("doc_id", "text_crc32").agg(
        F.min(F.struct("shard", "slot")).alias("first")
    )
    assignment = F.col(assignment_col)
    join_condition = assignment["doc_id"].eqNullSafe(F.col("doc_id")) & (
        assignment["text_crc32"] == _text_crc32()
    )
    (
        docs.join(
            first_assignments.select(F.struct("*").alias(assignment_col)),
            join_condition,
        )
        .withColumns(
            {"shard": assignment["first"]["shard"], "slot": assignment["first"]["slot"]}
        )
        .drop(assignment_col)
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_path)
    )


def _as_number(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, NumericType):
        return F.when(value.isNotNull(), F.hash(value).cast("double"))
    scaled = F.asinh(value)
    return F.when(F.abs(scaled) < math.inf, scaled)


def _root(points: DataFrame, corpus_stats: dict, axes: range, shards: int) -> DataFrame:
    """Assign all points to the root node. A node's ``key`` is the index of its first leaf."""
    duplicates = GroupStats.of(
        points.groupBy(F.col("text_hash").alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("weight").alias("weight"),
            F.min(F.struct("doc_id", "values"))["values"].alias("values"),
        )
        .where(F.col("n_rows") > 1)
    )
    values = F.coalesce("copies.values", "values")

    def quantize_axis(axis: int) -> Column:
        low = corpus_stats[f"low{axis}"]
        high = corpus_stats[f"high{axis}"]
        normalized = F.zeroifnull(F.try_divide(values[axis] - low, F.lit(high - low)))
        return F.floor(normalized * (2**_COORDINATE_BITS - 1))

    duplicate_bytes = F.col("copies.weight") - F.col("weight")
    is_splittable = (
        duplicate_bytes > corpus_stats["size"] / shards * _MAX_UNSPLIT_FRACTION
    ) & (F.col("copies.weight") > corpus_stats["largest"])
    id_bits = F.when(
        is_splittable, F.pmod(F.xxhash64("doc_id"), 2**_ID_BITS)
    ).otherwise(0)
    return duplicates.attach(
        points, F.col("text_hash"), "copies", F.col("doc_id"), "left"
    ).select(
        "doc_id",
        "weight",
        "text_crc32",
        F.array(*map(quantize_axis, axes)).alias("coordinates"),
        (F.pmod("text_hash", 2**_TEXT_BITS) * 2**_ID_BITS + id_bits).alias("tie"),
        F.lit(0).alias("key"),
        F.lit(shards).alias("leaves"),
    )


def _split_nodes(nodes: DataFrame, axes: range, tolerance: float) -> DataFrame:
    """Build the next level of the tree. Leaf nodes have a ``goal`` of 0, so they are not split."""
    coordinates = [F.col("coordinates")[axis] for axis in axes]
    widths = F.array(
        *[F.max(coordinate) - F.min(coordinate) for coordinate in coordinates]
    )
    left_leaves = F.shiftright("leaves", 1)
    targets = nodes.groupBy("key", "leaves").agg(
        F.count("*").alias("n_rows"),
        (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("axis"),
        (F.sum("weight") * (left_leaves / F.col("leaves"))).alias("goal"),
    )

    def position(node: Column) -> Column:
        coordinate = F.get("coordinates", node["axis"])
        return F.shiftleft(coordinate, _TEXT_BITS + _ID_BITS) + F.col("tie")

    splits = find_weighted_splits(nodes, targets, position, tolerance)
    is_left = position(F.col("node")) < F.col("node.cut")
    child_columns = {
        "key": F.when(is_left, F.col("key")).otherwise(F.col("key") + left_leaves),
        "leaves": F.when(is_left, left_leaves).otherwise(F.col("leaves") - left_leaves),
    }
    joined = splits.attach(nodes, F.col("key"), "node", F.col("doc_id"))
    return joined.withColumns(child_columns).drop("node")


def _with_slots(assignments: DataFrame, n_blocks: int) -> DataFrame:
    """Number each shard's rows block by block, so that no task holds an entire shard."""
    block_key = F.struct(
        "shard", F.pmod(F.xxhash64("doc_id"), n_blocks).alias("number")
    )
    cumulative_window = Window.partitionBy("key.shard").orderBy("key.number")
    block_offsets = GroupStats.of(
        assignments.groupBy(block_key.alias("key"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("start", F.sum("n_rows").over(cumulative_window) - F.col("n_rows"))
    )
    block_window = Window.partitionBy("block.key").orderBy(
        F.xxhash64("doc_id"), "text_crc32"
    )
    slot = F.col("block.start") + F.row_number().over(block_window) - 1
    return block_offsets.attach(
        assignments, block_key, "block", F.col("doc_id")
    ).select(*assignments.columns, slot.alias("slot"))
