"""Models fitted to past detections: biome imputation, forecasts, risk maps and brigade bases."""

import math
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF, STATE_BOX
from emberdesk.functions.geometry import (
    CELL_COLUMNS,
    BoundingBox,
    grid_cell,
    to_microdegrees,
)
from emberdesk.operators.skew import salted_join
from emberdesk.plans.fires.detections import read_hotspots
from emberdesk.storage import checkpoint, checkpoint_with_metrics

# The last complete year is held out for model evaluation.
HELD_OUT_YEAR = AS_OF.year - 1

# Side lengths of the nested grid squares used to count biomes, in log2 microdegrees: from about
# 0.07 degrees to about 4.
_BIOME_SQUARES = (16, 18, 20, 22)

# Number of recent years averaged to estimate the annual detection count.
_LEVEL_YEARS = 3

# Exponential decay in the risk map: each year's weight relative to the following year.
_YEARLY_DECAY = 0.9

# Seasonal prior strength: with this many years of data, a cell's monthly history gets half weight.
_SEASON_PRIOR_YEARS = 30

# Convergence tolerance for bases, as a relative reduction in the sum of squared distances.
_SETTLED_GAIN = 0.002

# Prior strength, in burned months, for shrinking a cell toward the mean of all cells.
_AVERAGE_PRIOR_MONTHS = 2


def fill_missing_biome(
    spark: SparkSession, source: str, *, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the biome from location for unlabelled detections and all from ``year`` onward.

    Labelled detections before ``year`` are counted in nested grid squares. The prediction is the
    most frequent biome in the smallest enclosing square with data, or else the global mode.
    """
    x = to_microdegrees(F.col("lon"))
    y = to_microdegrees(F.col("lat"))
    square_cols = {
        f"square_{bits}": F.shiftright(x, bits) * 2**32 + F.shiftright(y, bits)
        for bits in _BIOME_SQUARES
    }
    finest_col = next(iter(square_cols))
    hotspots = read_hotspots(spark, source).withColumns(square_cols)
    is_training = F.isnotnull("bioma") & (F.col("year") < year)
    top_biome = F.min(F.struct(-F.col("votes"), "bioma"))["bioma"]
    exploded_squares = F.posexplode(F.array(*square_cols)).alias("size", "square")

    counts = checkpoint(
        hotspots.groupBy(
            *square_cols, F.when(is_training, F.col("bioma")).alias("bioma")
        ).count()
    )
    biome_counts = counts.dropna(subset="bioma")
    global_mode = (
        biome_counts.groupBy("bioma")
        .agg(F.sum("count").alias("votes"))
        .select(top_biome)
    )
    square_modes = (
        biome_counts.select(exploded_squares, "bioma", "count")
        .groupBy("size", "square", "bioma")
        .agg(F.sum("count").alias("votes"))
        .groupBy("size", "square")
        .agg(top_biome.alias("winner"))
    )
    predictions = (
        counts.where(F.isnull("bioma"))
        .select(finest_col, exploded_squares)
        .join(square_modes, ["size", "square"])
        .groupBy(finest_col)
        .agg(F.min_by("winner", "size").alias("winner"))
    )
    to_predict = hotspots.where(~is_training).select("id", "bioma", finest_col)
    return salted_join(to_predict, predictions, [finest_col], "left").select(
        "id",
        "bioma",
        F.coalesce("winner", global_mode.scalar()).alias("predicted_bioma"),
    )


def _monthly_sums(value: Column) -> Column:
    """Aggregate ``value`` into an array of twelve sums, one per ``month_no``."""
    sums = [
        F.zeroifnull(F.sum(F.when(F.col("month_no") == m, value))) for m in range(1, 13)
    ]
    return F.array(*sums)


def _sum_months(monthly_values: Column) -> Column:
    return reduce(Column.__add__, [monthly_values[i] for i in range(12)])


def _month_start_date(year: int) -> Column:
    return F.make_date(F.lit(year), F.col("month_index") + 1, F.lit(1)).alias("month")


def forecast_monthly_hotspots(
    spark: SparkSession, source: str, *, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast each municipality's monthly detections in ``year`` from prior years.

    The forecast is the recent mean annual count, times the municipality's share of detections,
    times the month's share. Seasonality is statewide, since per-municipality data is too noisy.
    """
    is_training = F.col("year") < year
    count = F.col("count")
    counts = checkpoint(
        read_hotspots(spark, source)
        .where(F.col("year") <= year)
        .groupBy("municipio", "year", F.month("day").alias("month_no"))
        .count()
    )
    # Safe to collect: one row per year.
    yearly_rows = (
        counts.where(is_training)
        .groupBy("year")
        .agg(_monthly_sums(count).alias("months"))
        .collect()
    )
    history = [months for _, months in sorted(yearly_rows)] or [[0] * 12]
    total = max(sum(map(sum, history)), 1)
    recent_totals = [sum(months) for months in history[-_LEVEL_YEARS:]]
    state_forecast = [
        sum(month) / total * sum(recent_totals) / len(recent_totals)
        for month in zip(*history)
    ]
    return (
        counts.groupBy("municipio")
        .agg(
            (F.sum(F.when(is_training, count)) / total).alias("share"),
            _monthly_sums(F.when(~is_training, count)).alias("actuals"),
        )
        .dropna(subset=["municipio", "share"])
        .select("*", F.posexplode("actuals").alias("month_index", "actual"))
        .select(
            "municipio",
            _month_start_date(year),
            "actual",
            (F.col("share") * F.get(F.lit(state_forecast), "month_index")).alias(
                "forecast"
            ),
        )
    )


def cell_fire_risk(
    spark: SparkSession,
    source: str,
    *,
    year: int = HELD_OUT_YEAR,
    cells_per_degree: int = 10,
) -> DataFrame:
    """Estimate monthly fire probabilities in ``year`` for each cell that burned in a prior year.

    The monthly rate over all cells is scaled by the cell's relative risk, then blended with the
    cell's own history for that month, which distinguishes sources like kilns from seasonal fires.
    """
    is_training = F.col("year") < year
    weight = F.when(is_training, F.pow(_YEARLY_DECAY, year - 1 - F.col("year")))
    burned_months, weight_metrics = checkpoint_with_metrics(
        read_hotspots(spark, source)
        .where(F.col("year") <= year)
        .select(*grid_cell(cells_per_degree), "year", F.month("day").alias("month_no"))
        .distinct(),
        weights=F.collect_set(weight),
    )
    cells, cell_metrics = checkpoint_with_metrics(
        burned_months.groupBy(*CELL_COLUMNS)
        .agg(
            F.bool_or(is_training).alias("is_known"),
            _monthly_sums(weight).alias("record"),
            _monthly_sums((~is_training).cast("int")).alias("outcome"),
        )
        .where("is_known"),
        record=F.array(*[F.zeroifnull(F.avg(F.col("record")[i])) for i in range(12)]),
    )
    effective_years = sum(weight_metrics["weights"])
    monthly_means = list(cell_metrics["record"])
    relative_risk = (_sum_months(F.col("record")) + _AVERAGE_PRIOR_MONTHS) / (
        sum(monthly_means) + _AVERAGE_PRIOR_MONTHS
    )
    prior = -F.expm1(
        -relative_risk * F.get(F.lit(monthly_means), "month_index") / effective_years
    )
    risk = (F.col("own") + _SEASON_PRIOR_YEARS * prior) / (
        effective_years + _SEASON_PRIOR_YEARS
    )
    return cells.select("*", F.posexplode("record").alias("month_index", "own")).select(
        *CELL_COLUMNS,
        _month_start_date(year),
        (F.get("outcome", "month_index") > 0).alias("burned"),
        risk.alias("risk"),
    )


def _nearest_base(bases: list[tuple[float, float]]) -> dict[str, Column]:
    """Return columns for the nearest base's id and squared distance. Ties go to the lowest id."""
    offsets = [(F.col("lat") - lat, F.col("lon") - lon) for lat, lon in bases]
    distances = F.array(*[dlat * dlat + dlon * dlon for dlat, dlon in offsets])
    min_distance = F.array_min(distances.cast("array<double>"))
    return {
        "base_id": F.array_position(distances, min_distance).cast("int"),
        "distance": min_distance,
    }


def _fit_bases(
    locations: DataFrame, size: int, count: int, seed: int
) -> list[tuple[float, float]]:
    """Fit k-means centroids to the ``size`` distinct locations, weighted by detection count."""
    if size <= count:
        return sorted(map(tuple, locations.select("lat", "lon").collect()))
    points = locations.withColumn("features", array_to_vector(F.array("lat", "lon")))
    model = KMeans(k=count, weightCol="count", seed=seed).fit(points)
    return sorted({tuple(centroid.tolist()) for centroid in model.clusterCenters()})


def brigade_base_clusters(
    spark: SparkSession,
    source: str,
    *,
    count: int = 20,
    box: BoundingBox = STATE_BOX,
    seed: int = 0,
) -> DataFrame:
    """Propose two or more brigade bases by clustering the detections within a bounding box.

    Bases are iteratively moved to their cluster centroids until convergence.
    """
    hotspots = read_hotspots(spark, source).where(
        box.contains(F.col("lat"), F.col("lon"))
    )
    coords = [F.col(axis).cast("double").alias(axis) for axis in ("lat", "lon")]
    locations, metrics = checkpoint_with_metrics(hotspots.groupBy(*coords).count())
    bases = _fit_bases(locations, metrics["rows"], count, seed)
    weight = F.col("count")
    centroid = F.array(
        *[F.sum(weight * F.col(axis)) / F.sum(weight) for axis in ("lat", "lon")]
    )
    while True:
        cluster_stats = checkpoint(
            locations.withColumns(_nearest_base(bases))
            .groupBy("base_id")
            .agg(
                F.sum(weight).alias("detections"),
                F.sum(weight * F.col("distance")).alias("squared_distance"),
                centroid.alias("middle"),
            )
        )
        clusters = cluster_stats.collect()
        total_cost = sum(cluster["squared_distance"] for cluster in clusters)
        is_exact_fit = not total_cost
        if len(clusters) == len(bases) and (len(bases) == count or is_exact_fit):
            cost_reduction = sum(
                cluster["detections"]
                * math.dist(cluster["middle"], bases[cluster["base_id"] - 1]) ** 2
                for cluster in clusters
            )
            if is_exact_fit or cost_reduction <= _SETTLED_GAIN * total_cost:
                break
            bases = sorted({tuple(cluster["middle"]) for cluster in clusters})
            continue
        # k-means may leave a cluster empty. Reseed it at the location farthest from any base.
        bases = [bases[cluster["base_id"] - 1] for cluster in clusters]
        if not is_exact_fit:
            farthest_first = F.desc("distance"), "lat", "lon"
            farthest = (
                locations.withColumns(_nearest_base(bases))
                .orderBy(*farthest_first)
                .first()
            )
            bases = sorted([*bases, (farthest["lat"], farthest["lon"])])

    positions = F.lit([list(base) for base in bases]).cast("array<array<double>>")
    position = F.get(positions, F.col("base_id") - 1)
    return cluster_stats.select(
        "base_id",
        position[0].alias("base_lat"),
        position[1].alias("base_lon"),
        "detections",
        "squared_distance",
    )
