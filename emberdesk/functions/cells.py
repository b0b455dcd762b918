"""Parsing and validation of raw string fields in the fire feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberdesk.functions.geometry import DEGREES_TYPE

# Sentinel strings the feeds use for missing values.
MISSING_TOKENS = ("", "NA", "NaN", "null")

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value sentinels with null, leaving other values unchanged."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def is_number(cell: Column) -> Column:
    """Check whether the cell is a plain decimal number, allowing surrounding spaces."""
    return cell.rlike(_NUMBER_PATTERN)


def parse_degrees(cell: Column) -> Column:
    """Parse degrees to six decimal places, returning null on invalid input or overflow.

    Rounds half away from zero. The string is cast directly to decimal because an intermediate
    float would round some ties the wrong way and change the row's key.
    """
    return F.when(is_number(cell), cell.try_cast(DEGREES_TYPE))


def parse_timestamp(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``, returning null if invalid."""
    normalized = F.replace(cell, F.lit("/"), F.lit("-"))
    return F.when(cell.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))
