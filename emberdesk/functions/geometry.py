"""Point geometries, EWKT conversion and exact grid indexing."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spatial reference ID for unprojected longitude and latitude (WGS 84).
SRID = 4326

DEGREES_TYPE = "decimal(10,6)"
MICRODEGREES_PER_DEGREE = 1_000_000

CELL_COLUMNS = ("cell_lat", "cell_lon")

_COORDINATE_PATTERN = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
_POINT_EWKT_PATTERN = (
    rf"\ASRID=([0-9]+);POINT\({_COORDINATE_PATTERN} {_COORDINATE_PATTERN}\)\z"
)


class BoundingBox(NamedTuple):
    """A geographic bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: Column, lon: Column) -> Column:
        """Check whether a point lies within the box.

        Bounds are cast to the coordinate type to enable Parquet predicate pushdown.
        """
        south, north, west, east = (
            F.lit(Decimal(str(bound))).cast(DEGREES_TYPE) for bound in self
        )
        return lat.between(south, north) & lon.between(west, east)


def make_point(x: Column, y: Column, srid: int = SRID) -> Column:
    """Build a point struct from longitude ``x`` and latitude ``y``."""
    return F.struct(F.lit(srid).alias("srid"), x.alias("x"), y.alias("y"))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN doubles with null."""
    return F.when(F.abs(value) < float("inf"), value)


def format_plain_decimal(value: Column) -> Column:
    """Format a double losslessly without scientific notation, returning null if not finite."""
    text = finite_or_null(value).cast("string")
    # 340 decimal places cover the last significant digit of the smallest double.
    fixed_point = F.regexp_replace(
        F.format_string("%.340f", value), r"(?<=[0-9])0+\z", ""
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def point_ewkt(x: Column, y: Column, srid: int = SRID) -> Column:
    """Format a point as EWKT, longitude first; return null unless both coordinates are finite."""
    return F.concat(
        F.lit(f"SRID={srid};POINT("),
        format_plain_decimal(x),
        F.lit(" "),
        format_plain_decimal(y),
        F.lit(")"),
    )


def point_from_ewkt(text: Column) -> Column:
    """Parse ``point_ewkt`` output into a point struct, returning null for any other format."""

    def extract(group: int, name: str, data_type: str) -> Column:
        return (
            F.regexp_extract(text, _POINT_EWKT_PATTERN, group)
            .try_cast(data_type)
            .alias(name)
        )

    point = F.struct(
        extract(1, "srid", "int"), extract(2, "x", "double"), extract(3, "y", "double")
    )
    return F.when(text.rlike(_POINT_EWKT_PATTERN), point)


def to_microdegrees(degrees: Column) -> Column:
    """Convert a coordinate to integer microdegrees for exact distance arithmetic."""
    return (degrees.cast("decimal(11,6)") * MICRODEGREES_PER_DEGREE).cast("bigint")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer floor division without converting to floating point."""
    divisor = F.lit(divisor)
    return F.call_function(
        "div", (value - F.pmod(value, divisor)).cast("bigint"), divisor
    )


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the square grid indices ``cell_lat`` and ``cell_lon`` for ``lat`` and ``lon``."""
    return [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
