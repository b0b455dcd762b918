"""Optimizer hints: expressions that change the query plan without changing the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expression so downstream filters reuse its result instead of recomputing it.

    The optimizer pushes a filter below a projection by inlining the projected expression,
    regardless of its cost. It does not inline generators.
    """
    return F.explode(F.array(expr))
