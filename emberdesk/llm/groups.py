"""Per-group statistics and skew-tolerant joins back to the source rows.

This module uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.llm.columns import unique_column_name
from emberdesk.session import is_broadcastable, shuffle_partition_count
from emberdesk.storage import stage_with_metrics

# Sort positions within a group lie in ``range(POSITION_RANGE)``.
POSITION_RANGE = 2**62

_NUM_BINS = 1024
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class GroupStats:
    """A materialized table with one row per ``key``, where ``n_rows`` is the group size."""

    table: DataFrame
    measures: dict

    @classmethod
    def of(cls, table: DataFrame, **aggregates: Column) -> GroupStats:
        """Materialize ``table`` and record the given ``aggregates`` in ``measures``."""
        return cls(
            *stage_with_metrics(
                table, members=F.zeroifnull(F.sum("n_rows")), **aggregates
            )
        )

    def __len__(self) -> int:
        return self.measures["rows"]

    def attach(
        self,
        df: DataFrame,
        key: Column,
        output_col: str,
        spread_by: Column,
        how: str = "inner",
    ) -> DataFrame:
        """Add the statistics to ``df`` as the struct ``output_col``, joining null-safely on ``key``.

        The statistics are broadcast if their measured size allows. Otherwise, skewed keys are
        salted with a hash of ``spread_by``, and only their statistics are replicated.
        """
        spark = df.sparkSession
        stats_df = self.table.select(F.struct("*").alias(output_col))
        join_condition = key.eqNullSafe(F.col(output_col)["key"])
        if is_broadcastable(spark, self.measures):
            return df.join(F.broadcast(stats_df), join_condition, how)

        # Fewer than n_buckets groups can each hold more than 1 / n_buckets of the rows.
        n_buckets = shuffle_partition_count(spark) * _SALTS_PER_TASK
        n_salts = F.ceil(
            F.col(output_col)["n_rows"] / max(self.measures["members"] / n_buckets, 1)
        )
        skew_col = unique_column_name(df, "large")
        salt_col = unique_column_name(df, "salt")
        skewed_keys_df = stats_df.where(n_salts > 1).select(
            F.struct(
                F.col(output_col)["key"].alias("key"), n_salts.alias("salts")
            ).alias(skew_col)
        )
        row_salt = F.pmod(
            F.xxhash64(spread_by), F.coalesce(F.col(skew_col)["salts"], F.lit(1))
        )
        replicated_df = stats_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return (
            df.join(
                F.broadcast(skewed_keys_df),
                key.eqNullSafe(F.col(skew_col)["key"]),
                "left",
            )
            .join(replicated_df, join_condition & (row_salt == F.col(salt_col)), how)
            .drop(skew_col, salt_col)
        )


def find_weighted_splits(
    df: DataFrame,
    targets_df: DataFrame,
    position_fn: Callable[[Column], Column],
    tolerance: float = 0,
) -> GroupStats:
    """Find the split point in each group where cumulative weight is closest to its ``goal``.

    ``df`` has ``key``, ``doc_id`` and ``weight``. ``targets_df`` has one row per ``key`` with
    ``n_rows`` and ``goal``. ``position_fn`` takes that row as a struct and returns the sort
    position of each row in the group. The result is ``targets_df`` with ``cut``, the first
    position after the split. Rows with equal positions stay on the same side.

    Groups are never sorted. Each pass builds a weighted histogram and narrows the search to the
    bin containing the target, until that bin has a single position or weight <= ``tolerance``.
    """
    full_range = F.struct(
        F.lit(0).cast("long").alias("low"),
        F.lit(POSITION_RANGE - 1).alias("high"),
        F.col("goal").cast("double").alias("wanted"),
    )
    search_df = targets_df.withColumns(
        {"range": full_range, "cut": F.when(F.col("goal") <= 0, 0).cast("long")}
    )
    while (
        stats := GroupStats.of(search_df, open=F.count_if(F.isnull("cut")))
    ).measures["open"]:
        histogram_df = _build_histograms(df, stats, position_fn)
        target_bin = _find_target_bin(F.col("bins"), F.col("range.wanted"))
        search_df = stats.table.join(
            histogram_df, F.col("key").eqNullSafe(F.col("binned")), "left"
        )
        search_df = search_df.withColumn("range", target_bin).select(
            *targets_df.columns,
            "range",
            F.coalesce("cut", _nearest_bin_edge(tolerance)).alias("cut"),
        )
    return stats


def _build_histograms(
    df: DataFrame, stats: GroupStats, position_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the sorted, non-empty bins in the search range of each unresolved group."""
    low = F.col("group.range.low")
    high = F.col("group.range.high")
    bin_width = F.call_function("div", high - low, F.lit(_NUM_BINS)) + 1
    return (
        stats.attach(df, F.col("key"), "group", F.col("doc_id"))
        .where(F.isnull("group.cut"))
        .withColumn("position", position_fn(F.col("group")))
        .where(F.col("position").between(low, high))
        .groupBy("key", F.call_function("div", F.col("position") - low, bin_width))
        .agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .groupBy(F.col("key").alias("binned"))
        .agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "weight"))).alias(
                "bins"
            )
        )
    )


def _find_target_bin(bins: Column, target_weight: Column) -> Column:
    """Return the first bin where cumulative weight reaches ``target_weight``, or the last bin.

    Its ``wanted`` field is the weight still needed at the start of that bin.
    """

    def advance(acc: Column, next_bin: Column) -> Column:
        remaining = acc["wanted"] - acc["weight"]
        return F.when(remaining <= 0, acc).otherwise(
            next_bin.withField("wanted", remaining)
        )

    first_bin = F.get(bins, 0).withField("wanted", target_weight)
    return F.aggregate(F.slice(bins, 2, _NUM_BINS), first_bin, advance)


def _nearest_bin_edge(tolerance: float) -> Column:
    """Return the split point if the search has converged, otherwise null."""
    target_bin = F.col("range")
    has_converged = (target_bin["low"] == target_bin["high"]) | (
        target_bin["weight"] <= tolerance
    )
    include_bin = 2 * target_bin["wanted"] >= target_bin["weight"]
    edge = F.when(include_bin, target_bin["high"] + 1).otherwise(target_bin["low"])
    return F.when(target_bin.isNull(), 0).when(has_converged, edge)
