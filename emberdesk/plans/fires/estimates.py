"""Sketch-based approximate aggregations and sampling of the hotspot table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.functions.geometry import CELL_COLUMNS, grid_cell
from emberdesk.plans.fires.detections import read_hotspots, aggregate_grouping_sets
from emberdesk.sinks.table import Table
from emberdesk.storage import new_scratch_path

# 2**14 registers give a standard error of 0.8% in at most 8 KiB.
_SKETCH_BITS = 14

# Counters per reportable cell in the frequent-items sketch. This keeps the estimation error
# below a tenth of the reporting threshold.
_COUNTERS_PER_CELL = 40

# Number of intermediate groups that the per-task sketches are merged into.
_NUM_MERGE_GROUPS = 512


def approx_burned_cells(
    spark: SparkSession,
    source: str,
    *,
    cells_per_degree: int = 100,
    target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct burned grid cells per biome and year, and in total.

    One HyperLogLog sketch per year and biome is stored. The rollup levels union the stored
    sketches, so a cell that burns repeatedly is counted once.
    """
    sketches = Table(spark, target or new_scratch_path(spark, "burned_cells")).replace(
        read_hotspots(spark, source)
        .groupBy("year", "bioma")
        .agg(
            F.count("*").alias("detections"),
            F.hll_sketch_agg(
                F.xxhash64(*grid_cell(cells_per_degree)), _SKETCH_BITS
            ).alias("cells"),
        )
    )
    return aggregate_grouping_sets(
        sketches,
        {
            "year_biome": ["year", "bioma"],
            "year": ["year"],
            "biome": ["bioma"],
            "total": [],
        },
        F.sum("detections").alias("detections"),
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cells"),
    )


def approx_hottest_cells(
    spark: SparkSession, source: str, *, cells_per_degree: int = 10, one_in: int = 400
) -> DataFrame:
    """Find grid cells with at least ``1 / one_in`` of all detections and estimate their counts.

    Each task shuffles one fixed-size frequent-items sketch instead of its cells, and the sketches
    are merged in two stages. There are no false negatives, and no cell below half the threshold
    is reported.
    """
    cell_key = F.concat_ws(" ", *grid_cell(cells_per_degree))
    num_counters = F.lit(_COUNTERS_PER_CELL * one_in)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", num_counters)
    top_cells = F.call_function("approx_top_k_estimate", "sketch", F.lit(2 * one_in))
    return (
        read_hotspots(spark, source)
        .withColumn("merger", F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            F.call_function("approx_top_k_accumulate", cell_key, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("total_rows"),
        )
        # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .withColumn("hottest", top_cells)
        .select(F.inline("hottest"), "total_rows")
        .where(F.col("count") * one_in >= 0.75 * F.col("total_rows"))
        .select(
            *[
                F.split("item", " ")[i].cast("int").alias(name)
                for i, name in enumerate(CELL_COLUMNS)
            ],
            F.col("count").alias("detections"),
            "total_rows",
        )
    )


def hotspot_inspection_sample(
    spark: SparkSession, source: str, *, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for manual review, stratified by year and biome, with weights.

    Rows with the lowest id hashes are selected, so the result is independent of row order and
    each task shuffles only its local top rows per stratum.
    """
    stratum_cols = ["year", "bioma"]
    hotspots = read_hotspots(spark, source)
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled = (
        hotspots.withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= per_stratum)
        .select("id", F.struct(*stratum_cols).alias("stratum"))
    )
    stratum_size = F.col("count")
    counts = (
        hotspots.groupBy(*stratum_cols)
        .count()
        .withColumn("stratum", F.struct(*stratum_cols))
    )
    return sampled.join(counts, "stratum").select(
        "id",
        *stratum_cols,
        stratum_size.alias("stratum_rows"),
        (stratum_size / F.least(stratum_size, F.lit(per_stratum))).alias("weight"),
    )
