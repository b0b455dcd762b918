"""Fire counts over time, by municipality, biome and satellite.

Each report pre-aggregates detections by day, month or year. Window partitions therefore have
one row per period, regardless of how many detections a municipality or biome has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.functions.times import month_start
from emberdesk.operators.skew import broadcast_or_salted_join
from emberdesk.plans.fires.detections import read_hotspots, aggregate_grouping_sets
from emberdesk.storage import checkpoint, checkpoint_with_metrics


def hotspot_daily_bulletin(spark: SparkSession, source: str) -> DataFrame:
    """Count detections per municipality and day, with 7-day, YTD and prior-year YTD totals."""
    municipality_window = Window.partitionBy("municipio")
    # Encode dates as yyyyMMdd so that one year is a fixed offset, even across leap years.
    year_offset = 10_000
    date_window = municipality_window.orderBy(
        F.year("day") * year_offset + F.month("day") * 100 + F.dayofmonth("day")
    )
    year_window = municipality_window.orderBy(F.year("day"))
    week_window = municipality_window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)

    def year_to_date(years_back: int):
        through_date = date_window.rangeBetween(
            Window.unboundedPreceding, -years_back * year_offset
        )
        before_year = year_window.rangeBetween(
            Window.unboundedPreceding, -years_back - 1
        )
        total = F.sum("detections")
        return F.zeroifnull(total.over(through_date)) - F.zeroifnull(
            total.over(before_year)
        )

    return (
        read_hotspots(spark, source)
        .dropna(subset="municipio")
        .groupBy("municipio", "day")
        .agg(
            F.count("*").alias("detections"),
            F.count_distinct("satelite").alias("satellites"),
        )
        .withColumns(
            {
                "last_7_days": F.sum("detections").over(week_window),
                "year_to_date": year_to_date(0),
                "previous_year_to_date": year_to_date(1),
            }
        )
    )


def hotspot_biome_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count detections, fire days and municipalities by biome, year and month, with subtotals."""
    grouping_sets = {
        "month_biome": ["year", "month", "bioma"],
        "year_biome": ["year", "bioma"],
        "year": ["year"],
        "biome": ["bioma"],
        "total": [],
    }
    # Pre-aggregate, because each input row is replicated once per grouping set.
    daily_counts = (
        read_hotspots(spark, source)
        .groupBy("year", F.month("day").alias("month"), "bioma", "day", "municipio")
        .count()
    )
    return aggregate_grouping_sets(
        daily_counts,
        grouping_sets,
        F.sum("count").alias("detections"),
        F.count_distinct("day").alias("fire_days"),
        F.count_distinct("municipio").alias("municipalities"),
    )


def hotspot_top_municipalities(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """Return each year's top municipalities by detections, with their previous year's rank.

    Only distinct counts are ranked, which keeps the window small even with many name variants.
    """
    by_municipality = read_hotspots(spark, source).groupBy("year", "municipio")
    counts = checkpoint(by_municipality.agg(F.count("*").alias("detections")))
    year_window = Window.partitionBy("year")
    detections = F.col("detections")
    # Detections without a municipality count toward the yearly total but are not ranked.
    num_tied = F.count("municipio")
    year_total = F.sum(F.sum(detections)).over(year_window)
    ranks, metrics = checkpoint_with_metrics(
        counts.groupBy("year", detections).agg(
            (
                F.sum(num_tied).over(year_window.orderBy(-detections)) - num_tied + 1
            ).alias("position"),
            (detections / year_total).alias("share"),
        )
    )
    previous_year_window = (
        Window.partitionBy("municipio").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        broadcast_or_salted_join(counts, ranks, metrics["rows"], ["year", "detections"])
        .dropna(subset="municipio")
        .select(*counts.columns, F.col("position").cast("int"), "share")
        .withColumn("previous_position", F.max("position").over(previous_year_window))
        .where(F.col("position") <= top)
    )


def hotspot_monthly_anomaly(spark: SparkSession, source: str) -> DataFrame:
    """Compare each biome's monthly count to the same month in prior years and flag record highs.

    Months with no detections at all are treated as not loaded. In all other months, a biome
    without detections gets a count of 0.
    """
    counts = checkpoint(
        read_hotspots(spark, source)
        .groupBy("bioma", month_start(F.col("data")).alias("month"))
        .count()
    )
    zero_counts = (
        counts.select("bioma")
        .distinct()
        .withColumn("covered", counts.select(F.collect_set("month")).scalar())
        .select("bioma", F.explode("covered").alias("month"), F.lit(0).alias("count"))
    )
    baseline = (
        Window.partitionBy("bioma", F.month("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    detections = F.col("detections")
    mean = F.avg("detections").over(baseline)
    return (
        counts.unionByName(zero_counts)
        .dropna(subset="bioma")
        .groupBy("bioma", "month")
        .agg(F.sum("count").alias("detections"))
        .withColumns(
            {
                "baseline_years": F.count("*").over(baseline).cast("int"),
                "baseline_mean": mean,
                "z_score": F.try_divide(
                    detections - mean, F.stddev(detections).over(baseline)
                ),
                "is_record": (detections > F.max(detections).over(baseline)).eqNullSafe(
                    True
                ),
            }
        )
    )


def hotspot_burning_streaks(
    spark: SparkSession, source: str, *, min_days: int = 2
) -> DataFrame:
    """Find each municipality's streaks of consecutive days with detections."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    municipality_window = Window.partitionBy("municipio").orderBy("day")
    streak_id = F.unix_date("day") - F.row_number().over(municipality_window)
    return (
        read_hotspots(spark, source)
        .dropna(subset="municipio")
        .groupBy("municipio", "day")
        .count()
        .withColumn("streak", streak_id)
        .groupBy("municipio", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("count").alias("detections"),
            F.min_by("day", F.struct(-F.col("count"), "day")).alias("peak_day"),
        )
        .where(F.col("days") >= min_days)
        .drop("streak")
    )


def satellite_coverage_gaps(
    spark: SparkSession, source: str, *, min_silent_days: int = 30
) -> DataFrame:
    """Find each satellite's long coverage gaps and count the other detections during each gap.

    A count of 0 means that the table has no data at all for that period.
    """
    counts = checkpoint(read_hotspots(spark, source).groupBy("satelite", "day").count())
    # This window is unpartitioned, but its input has only one row per day.
    running_total = F.sum("count").over(Window.orderBy("day"))
    totals = (
        counts.groupBy("day")
        .agg(F.sum("count").alias("count"))
        .select(
            "day",
            running_total.alias("through"),
            (running_total - F.col("count")).alias("before"),
        )
    )
    satellite_window = Window.partitionBy("satelite").orderBy("day")
    last_seen = F.lag("day").over(satellite_window)
    return (
        counts.dropna(subset="satelite")
        .join(totals, "day")
        .select(
            "satelite",
            last_seen.alias("last_seen"),
            F.col("day").alias("next_seen"),
            (F.datediff("day", last_seen) - 1).alias("silent_days"),
            (F.col("before") - F.lag("through").over(satellite_window)).alias(
                "other_detections"
            ),
        )
        .where(F.col("silent_days") >= min_silent_days)
    )
