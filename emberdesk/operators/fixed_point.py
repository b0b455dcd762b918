"""Fixed-point solver for linear systems on graphs, such as ranks and random-walk probabilities."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.graph_tasks import solve_system
from emberdesk.operators.skew import broadcast_or_salted_join
from emberdesk.session import MAX_TASK_EDGES, MAX_TASK_UNKNOWNS
from emberdesk.storage import (
    checkpoint,
    checkpoint_with_metrics,
    stage_with_metrics,
    stage,
)

# Terms are substituted if their weight exceeds the first threshold that fits the row budget.
_HEAVY_WEIGHTS = (0.0, 1 / 16, 1 / 2)

# Substitution row budget: _MOST_GROWTH times the system's row count, but at least _CHEAP_ROWS.
_MOST_GROWTH, _CHEAP_ROWS = 16, 1_000_000


def fixed_point(
    constants: DataFrame, terms: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Find the least fixed point of value(node) = constant(node) + sum(weight * value(other)).

    ``constants`` has one (``node``, ``value``) row per node, and ``terms`` has (``node``,
    ``other``, ``weight``) rows. Constants and weights must be non-negative, and a finite solution
    must exist. Returns ``node`` and ``value``.

    A system that fits in one task is solved directly. For larger systems, self-loops and
    high-weight cycles are first eliminated by substitution. The solution is then computed with
    iterative joins until every value's relative error is provably below ``tolerance``.
    """
    spark = constants.sparkSession
    # Constants are represented as terms with a null ``other``.
    system, metrics = checkpoint_with_metrics(
        terms.unionByName(
            constants.withColumnRenamed("value", "weight"), allowMissingColumns=True
        ),
        unknowns=F.count_if(F.isnull("other")),
    )
    if metrics["rows"] <= MAX_TASK_EDGES.of(spark) and metrics[
        "unknowns"
    ] <= MAX_TASK_UNKNOWNS.of(spark):
        return checkpoint(
            system.coalesce(1).mapInPandas(solve_system, constants.schema)
        )
    system = _substitute_heavy_terms(
        system, max(_MOST_GROWTH * metrics["rows"], _CHEAP_ROWS), tolerance
    )
    return _sum_walk_series(system, metrics["unknowns"], tolerance)


def _merge_terms(system: DataFrame) -> DataFrame:
    return system.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _eliminate_self_loops(system: DataFrame) -> DataFrame:
    """Eliminate self-loops by rewriting x = w * x + rest as x = rest / (1 - w)."""
    is_self_loop = F.col("node").eqNullSafe(F.col("other")) & (F.col("weight") < 1)
    self_loops = system.where(is_self_loop).select(
        "node", F.col("weight").alias("loop")
    )
    scaled_weight = F.col("weight") / (1 - F.zeroifnull("loop"))
    remaining_terms = system.where(~is_self_loop).join(self_loops, "node", "left")
    return remaining_terms.select("node", "other", scaled_weight.alias("weight"))


def _substitute_heavy_terms(
    system: DataFrame, max_rows: int, tolerance: float
) -> DataFrame:
    """Return an equivalent system with high-weight terms expanded by substitution.

    Each pass doubles the length of the walks that a substituted term covers.
    """
    previous_constant_sum = -1.0
    while True:
        system, metrics = stage_with_metrics(
            _eliminate_self_loops(_merge_terms(system)),
            constant=F.sum(F.when(F.isnull("other"), F.col("weight"))),
        )
        if not metrics["constant"] or metrics["constant"] <= previous_constant_sum * (
            1 + tolerance
        ):
            return system
        previous_constant_sum = metrics["constant"]

        term_counts = system.groupBy(F.col("node").alias("other")).count()
        row_count_exprs = [
            F.sum(F.when(F.col("weight") > w, F.col("count"))) for w in _HEAVY_WEIGHTS
        ]
        row_counts = (
            broadcast_or_salted_join(system, term_counts, metrics["rows"], ["other"])
            .agg(*row_count_exprs)
            .first()
        )
        feasible_thresholds = [
            w
            for w, num_rows in zip(_HEAVY_WEIGHTS, row_counts)
            if num_rows and num_rows <= max_rows
        ]
        if not feasible_thresholds:
            return system
        should_substitute = F.isnotnull("other") & (
            F.col("weight") > feasible_thresholds[0]
        )
        next_hop_terms = system.toDF("other", "beyond", "factor")
        substituted = broadcast_or_salted_join(
            system.where(should_substitute), next_hop_terms, metrics["rows"], ["other"]
        )
        system = system.where(~should_substitute).union(
            substituted.select("node", "beyond", F.col("weight") * F.col("factor"))
        )


def _sum_walk_series(
    system: DataFrame, num_unknowns: int, tolerance: float
) -> DataFrame:
    """Sum the contributions of increasingly long walks (the Neumann series) until convergence.

    If doubling the walk length increases every value by at most a fraction q, then all longer
    walks together add at most q * q / (1 - q).
    """
    constants = system.where(F.isnull("other")).select(
        "node", F.col("weight").alias("value")
    )
    values = constants
    for iteration in count():
        previous_values = values.toDF("node", "before")
        for _ in range(2**iteration):
            joined = broadcast_or_salted_join(
                system, values.toDF("other", "value"), num_unknowns, ["other"]
            )
            contributions = joined.select("node", F.col("weight") * F.col("value"))
            total = F.sum("value").alias("value")
            values = stage(constants.union(contributions).groupBy("node").agg(total))
        growth = F.coalesce(F.try_divide("value", "before") - 1, F.lit(math.inf))
        positive_values = values.join(previous_values, "node").where(F.col("value") > 0)
        max_growth, max_value = positive_values.agg(
            *[F.zeroifnull(F.max(c)) for c in (growth, "value")]
        ).first()
        if not math.isfinite(max_value):
            raise ArithmeticError("the system has no finite solution")
        if max_growth < 1 and max_growth * max_growth / (1 - max_growth) <= tolerance:
            return values
