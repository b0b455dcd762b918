"""Exact quantiles for arbitrarily large groups.

Spark's exact percentile keeps every value of a group in one task's memory. This module builds
a histogram with cumulative counts instead, so a quantile becomes an ordinary aggregate::

    histogram(df, ["group"], "value").groupBy("group").agg(quantile("value", 50))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.timeline import Timeline, group_sum, running_sum
from emberdesk.storage import checkpoint_with_metrics


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its ``frequency`` and any ``extra_aggs``.

    Null values keep a row so that the extra aggregates include them, but their frequency is 0.
    """
    aggregates = {"frequency": F.count(value_col), **extra_aggs}
    counts, metrics = checkpoint_with_metrics(
        df.groupBy(*keys, value_col).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
    )
    timeline = Timeline.of(counts, keys, [value_col], metrics["rows"])
    return timeline.annotate(
        _up_to=running_sum("frequency"), _all=group_sum("frequency")
    ).rows


def quantile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank quantile: position ceil(n * percent / 100) of n ascending values."""
    return F.min(
        F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value_col))
    )


def mean(value_col: str) -> Column:
    """Return the mean of a group's values, or null if it has none."""
    return F.try_divide(
        F.sum(F.col(value_col) * F.col("frequency")), F.sum("frequency")
    )
