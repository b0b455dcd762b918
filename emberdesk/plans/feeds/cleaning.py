"""Validate raw feed lines and parse them into typed detections."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.functions.cells import (
    is_number,
    parse_degrees,
    parse_timestamp,
    null_if_missing,
)
from emberdesk.functions.geometry import make_point
from emberdesk.functions.hints import prevent_filter_pushdown
from emberdesk.sinks.hotspot_table import KEY, LABEL_MAX_LENGTHS

OK = "ok"
OTHER_STATE = "other_state"

# Lines missing a required value are dropped during a load.
INCOMPLETE_VERDICTS = ("missing_coordinate", "bad_time")

# Lines with values that do not fit the table schema cause a load to reject the entire file.
INVALID_VALUE_VERDICTS = ("bad_number", "overflow", "too_long")


def filter_state(lines: DataFrame, state: str) -> DataFrame:
    """Return the lines whose state exactly matches ``state``."""
    return lines.where(F.col("estado") == state)


def parse_key_columns() -> dict[str, Column]:
    """Return expressions that parse the coordinates and timestamp; invalid values become null."""
    return {
        "lat": parse_degrees(F.col("lat")),
        "lon": parse_degrees(F.col("lon")),
        "data": parse_timestamp(F.col("data_hora_gmt")),
    }


def filter_complete_keys(lines: DataFrame) -> DataFrame:
    """Parse the ``lat``, ``lon`` and ``data`` key columns and drop lines where any is null."""
    key = F.struct(*[value.alias(name) for name, value in parse_key_columns().items()])
    parsed = lines.withColumn("key", prevent_filter_pushdown(key)).drop(*KEY)
    return parsed.select("*", "key.*").drop("key").dropna(subset=list(KEY))


def validate_lines(lines: DataFrame, state: str) -> DataFrame:
    """Add a parsed ``detection`` struct and a ``verdict``: the first failed check, or ``OK``."""
    lat = null_if_missing(F.col("lat"))
    lon = null_if_missing(F.col("lon"))
    detection = F.struct(
        *[value.alias(name) for name, value in parse_key_columns().items()],
        *[null_if_missing(F.col(label)).alias(label) for label in LABEL_MAX_LENGTHS],
        # The geometry keeps full precision, whereas the key coordinates are rounded.
        make_point(lon.try_cast("double"), lat.try_cast("double")).alias("geom"),
    )
    verdict = (
        F.when(~F.col("estado").eqNullSafe(state), OTHER_STATE)
        .when(lat.isNull() | lon.isNull(), "missing_coordinate")
        .when(F.isnull("detection.data"), "bad_time")
        .when(
            F.isnull("detection.lat") | F.isnull("detection.lon"),
            F.when(is_number(lat) & is_number(lon), "overflow").otherwise("bad_number"),
        )
        .when(
            reduce(
                or_,
                [
                    F.length(label) > max_length
                    for label, max_length in LABEL_MAX_LENGTHS.items()
                ],
            ),
            "too_long",
        )
        .otherwise(OK)
    )
    parsed = lines.withColumn("detection", prevent_filter_pushdown(detection))
    return parsed.withColumn("verdict", verdict)
