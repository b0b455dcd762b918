"""Skew-aware window functions for arbitrarily large groups.

A standard window sends all rows of a key to one task. A ``Timeline`` splits each skewed key into
consecutive slices, evaluates the window within each slice, and then combines the results with
carry-over values from earlier or later slices. Unskewed keys are not split and need a single
shuffle, as in a standard window::

    Timeline.of(moves, ["case"], ["time", "id"]).annotate(
        position=running_sum(F.lit(1)), next_time=following("time")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from emberdesk.operators.skew import (
    SLICE_BOUNDARIES,
    join_skew_metadata,
    repartition_by_row_count,
    estimate_key_skew,
)
from emberdesk.session import MAX_TASK_ROWS

_SLICE_COLUMN = "_slice"

# Filter on this flag instead of the slice column. The optimizer would inline the slice's binary
# search into the filter, doubling the expression size with each search step.
_IS_SKEWED_COLUMN = "_is_heavy"


@dataclass(frozen=True)
class _WindowOrdering:
    groups: Sequence[str]
    order: Sequence[str]

    def window(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self.groups).orderBy(*map(direction, self.order))


@dataclass(frozen=True)
class _AdjacentValue:
    """A lag or lead value, wrapped in a struct to distinguish a null from a missing row."""

    value: Column
    shift: Callable[[Column], Column]
    edge: Callable[[Column, Column], Column]

    def within(self, row_ordering: _WindowOrdering) -> Column:
        return self.shift(F.struct(self.value.alias("value"))).over(
            row_ordering.window()
        )

    def summary(self, row_ordering: _WindowOrdering) -> Column:
        return self.edge(
            F.struct(self.value.alias("value")), F.struct(*row_ordering.order)
        )

    def carried(self, summary: Column, slice_ordering: _WindowOrdering) -> Column:
        return self.shift(summary).over(slice_ordering.window())

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return F.coalesce(local_value, carry_over)["value"]


@dataclass(frozen=True)
class _RunningAggregate:
    """A cumulative aggregate from the start or end of the group through the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool

    def within(self, row_ordering: _WindowOrdering) -> Column:
        frame = row_ordering.window(self.backwards).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return self.aggregate(self.value).over(frame)

    def summary(self, row_ordering: _WindowOrdering) -> Column:
        return self.aggregate(self.value)

    def carried(self, summary: Column, slice_ordering: _WindowOrdering) -> Column:
        frame = slice_ordering.window(self.backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.aggregate(summary).over(frame)


@dataclass(frozen=True)
class _GroupTotal:
    """A sum over the whole group."""

    value: Column

    def within(self, row_ordering: _WindowOrdering) -> Column:
        return self.carried(self.value, row_ordering)

    def summary(self, row_ordering: _WindowOrdering) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_ordering: _WindowOrdering) -> Column:
        frame = slice_ordering.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(summary).over(frame)

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return F.coalesce(carry_over, local_value)


Measure = _AdjacentValue | _RunningAggregate | _GroupTotal


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def previous(value: Column | str) -> Measure:
    """Return the previous row's value (lag), or null for a group's first row."""
    return _AdjacentValue(_to_column(value), F.lag, F.max_by)


def following(value: Column | str) -> Measure:
    """Return the next row's value (lead), or null for a group's last row."""
    return _AdjacentValue(_to_column(value), F.lead, F.min_by)


def running_sum(value: Column | str, backwards: bool = False) -> Measure:
    """Return the sum over the current and preceding rows (following if ``backwards``)."""
    return _RunningAggregate(_to_column(value), F.sum, _null_safe_add, backwards)


def running_min(value: Column | str, backwards: bool = False) -> Measure:
    """Return the minimum over the current and preceding rows (following if ``backwards``)."""
    return _RunningAggregate(_to_column(value), F.min, F.least, backwards)


def running_max(value: Column | str, backwards: bool = False) -> Measure:
    """Return the maximum over the current and preceding rows (following if ``backwards``)."""
    return _RunningAggregate(_to_column(value), F.max, F.greatest, backwards)


def row_position(backwards: bool = False) -> Measure:
    """Return the 1-based row number within the group, counted from the end if ``backwards``."""
    return running_sum(F.lit(1), backwards)


def group_sum(value: Column | str) -> Measure:
    """Return the sum over the row's whole group."""
    return _GroupTotal(_to_column(value))


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by key and sorted ascending with nulls first. Null is a valid grouping key."""

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _heavy: DataFrame | None
    _count: int
    _is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ) -> Timeline:
        """Group ``df`` by ``keys``. ``order`` must uniquely identify each row within a group.

        The input is counted and sampled eagerly, so checkpoint it if it is expensive to compute.
        """
        skewed_keys, count = estimate_key_skew(df, keys, order, count)
        sliced = df if skewed_keys is None else _slice(df, skewed_keys, keys, order)
        return cls(sliced, tuple(keys), tuple(order), skewed_keys, count)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE_COLUMN, _IS_SKEWED_COLUMN)

    @property
    def _groups(self) -> tuple[str, ...]:
        """The shuffle partitioning columns."""
        return (
            self._keys
            if self._heavy is None
            else (*self._keys, _SLICE_COLUMN, _IS_SKEWED_COLUMN)
        )

    @property
    def _shuffled(self) -> DataFrame:
        """The rows, repartitioned to suit the row count. Small inputs use Spark's own shuffle."""
        if self._is_shuffled or self._count <= MAX_TASK_ROWS.of(
            self._sliced.sparkSession
        ):
            return self._sliced
        return repartition_by_row_count(self._sliced, self._count, *self._groups)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Later measures see only the remaining rows and need no extra shuffle."""
        return replace(self, _sliced=self._sliced.where(condition))

    def look_up(self, lookup_df: DataFrame) -> Timeline:
        """Left-join a table with one row per key. The join and the measures share one shuffle."""
        if self._heavy is not None:
            slice_ids = F.sequence(
                F.lit(0), F.zeroifnull(F.array_size(SLICE_BOUNDARIES))
            )
            lookup_df = join_skew_metadata(lookup_df, self._heavy, self._keys).select(
                *lookup_df.columns,
                F.explode(slice_ids).alias(_SLICE_COLUMN),
                F.isnotnull(SLICE_BOUNDARIES).alias(_IS_SKEWED_COLUMN),
            )
        joined = self._shuffled.join(lookup_df, list(self._groups), "left")
        return replace(self, _sliced=joined, _is_shuffled=True)

    def annotate(self, **measures: Measure) -> Timeline:
        """Add one column per measure."""
        row_ordering = _WindowOrdering(self._groups, self._order)
        local_cols = {name: m.within(row_ordering) for name, m in measures.items()}
        df = self._shuffled.withColumns(local_cols)
        if self._heavy is not None:
            df = join_skew_metadata(
                df, self._carry_overs(measures, row_ordering), self._groups
            )

        def get_carry_over(name: str) -> Column:
            return F.lit(None) if self._heavy is None else F.col("_carried")[name]

        final_cols = {
            name: m.combine(F.col(name), get_carry_over(name))
            for name, m in measures.items()
        }
        return replace(
            self, _sliced=df.withColumns(final_cols).drop("_carried"), _is_shuffled=True
        )

    def runs(self, label: Column, **measures: Measure) -> DataFrame:
        """Return the first row of each run of consecutive rows with the same ``label`` (null-safe).

        ``run_no`` is the 1-based run number within the group and ``run_length`` is the run's row
        count. ``measures`` are evaluated over these first rows, so ``following`` sees the next run.
        """
        label_struct = F.struct(label.alias("label"))
        end_exclusive = F.coalesce("_next_start", F.col("_rows") + 1)
        # All measures use ascending order so that they share a single sort.
        return (
            self.annotate(
                _before=previous(label_struct),
                _start=row_position(),
                _rows=group_sum(F.lit(1)),
            )
            .where(~label_struct.eqNullSafe(F.col("_before")))
            .annotate(
                run_no=row_position(), _next_start=following("_start"), **measures
            )
            .rows.withColumn("run_length", end_exclusive - F.col("_start"))
            .drop("_before", "_start", "_rows", "_next_start")
        )

    def _carry_overs(
        self, measures: dict[str, Measure], row_ordering: _WindowOrdering
    ) -> DataFrame:
        """Return one row per slice of a skewed key, with the carry-over from its other slices."""
        slice_ordering = _WindowOrdering(self._keys, (_SLICE_COLUMN,))
        carry_overs = [
            m.carried(F.col(name), slice_ordering).alias(name)
            for name, m in measures.items()
        ]
        return (
            self._sliced.where(F.col(_IS_SKEWED_COLUMN) & self._may_be_heavy())
            .groupBy(*row_ordering.groups)
            .agg(*[m.summary(row_ordering).alias(name) for name, m in measures.items()])
            .select(*row_ordering.groups, F.struct(*carry_overs).alias("_carried"))
        )

    def _may_be_heavy(self) -> Column:
        """Build a Parquet pushdown predicate on the first key column to skip unskewed keys."""
        key = self._keys[0]
        if not isinstance(self._heavy.schema[key].dataType, StringType | IntegralType):
            return F.lit(True)
        skewed_values = {value for (value,) in self._heavy.select(key).collect()}
        is_skewed_value = F.col(key).isin(sorted(skewed_values - {None}))
        return (
            is_skewed_value | F.isnull(key)
            if None in skewed_values
            else is_skewed_value
        )


def _slice(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slice indexes by binary search: the number of boundaries at or before each row."""
    max_boundaries = max(
        size for (size,) in skewed_keys.select(F.size(SLICE_BOUNDARIES)).collect()
    )
    sliced = join_skew_metadata(df, skewed_keys, keys).withColumn(
        _SLICE_COLUMN, F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        boundary = F.get(SLICE_BOUNDARIES, F.col(_SLICE_COLUMN) + (2**bit - 1))
        step = F.when(boundary <= F.struct(*order), 2**bit).otherwise(0)
        sliced = sliced.withColumn(_SLICE_COLUMN, F.col(_SLICE_COLUMN) + step)
    return sliced.withColumn(_IS_SKEWED_COLUMN, F.isnotnull(SLICE_BOUNDARIES)).drop(
        SLICE_BOUNDARIES
    )
