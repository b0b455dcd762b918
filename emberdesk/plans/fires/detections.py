"""Shared helpers for reading and aggregating stored detections in reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.geometry import to_microdegrees
from emberdesk.sources.tables import SourceTables


def read_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Read all detections, adding ``year`` and ``day`` columns derived from the timestamp."""
    date_cols = {"year": F.year("data"), "day": F.col("data").cast("date")}
    return SourceTables(spark, source)["foco_calor"].withColumns(date_cols)


def plane_position(lon: Column, lat: Column, prefix: str = "") -> list[Column]:
    """Return the coordinates as ``x`` and ``y`` columns in integer microdegrees."""
    return [
        to_microdegrees(lon).alias(f"{prefix}x"),
        to_microdegrees(lat).alias(f"{prefix}y"),
    ]


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over named grouping sets. The first set must contain all grouping columns.

    ``level`` names each row's grouping set, which distinguishes subtotals from null-keyed groups.
    """
    columns = next(iter(grouping_sets.values()))
    level_exprs = [
        F.when(
            F.array(*map(F.grouping, columns))
            == F.lit([int(c not in keys) for c in columns]),
            name,
        )
        for name, keys in grouping_sets.items()
    ]
    summary = df.groupingSets(list(grouping_sets.values()), *columns).agg(
        F.coalesce(*level_exprs).alias("level"), *aggregates
    )
    return summary.select("level", *summary.drop("level").columns)
