"""Data quality reports on the feeds and on the records dropped during ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import STATE, STATE_BOX
from emberdesk.functions.cells import parse_timestamp, null_if_missing
from emberdesk.functions.geometry import BoundingBox
from emberdesk.functions.text import fold_name
from emberdesk.functions.times import HOUR, elapsed, month_start
from emberdesk.operators.quantiles import histogram, quantile
from emberdesk.operators.skew import salted_join
from emberdesk.plans.feeds.cleaning import filter_state, filter_complete_keys
from emberdesk.sinks.hotspot_table import KEY
from emberdesk.sources.feeds import (
    FEED_COLUMNS,
    DAILY,
    MONTHLY,
    PERIOD_KEY,
    Feed,
    is_feed,
)
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint


def reconcile_daily_and_monthly_feeds(
    spark: SparkSession, source: str, *, state: str = STATE
) -> DataFrame:
    """Compare the daily and monthly feeds by month, and count the detections not yet stored."""
    tables = SourceTables(spark, source)
    labels = F.struct(
        *[null_if_missing(F.col(label)) for label in ("satelite", "municipio", "bioma")]
    )

    def first_labels(feed: Feed) -> Column:
        return F.min_by(labels, F.when(is_feed(feed), F.col("linha_id")))

    stored_keys = tables["foco_calor"].groupBy(*KEY).agg(F.lit(True).alias("is_stored"))
    return (
        filter_complete_keys(
            filter_state(tables["foco_linha"], state).where(is_feed(DAILY, MONTHLY))
        )
        .groupBy(*KEY)
        .agg(first_labels(DAILY).alias("daily"), first_labels(MONTHLY).alias("monthly"))
        .join(stored_keys, list(KEY), "left")
        .groupBy(month_start(F.col("data")).alias("month"))
        .agg(
            F.count_if(F.isnull("monthly")).alias("daily_only"),
            F.count_if(F.isnull("daily")).alias("monthly_only"),
            F.count_if(F.isnotnull("daily") & F.isnotnull("monthly")).alias("in_both"),
            F.count_if(F.col("daily") != F.col("monthly")).alias("labels_differ"),
            F.count_if(F.isnull("is_stored")).alias("not_stored"),
        )
    )


def feed_key_conflicts(
    spark: SparkSession, source: str, *, state: str = STATE
) -> DataFrame:
    """Count detections lost per satellite pair because the deduplication key omits satellite."""
    # Each window partition has one row per satellite, regardless of how many duplicates a key has.
    kept_satellite = F.min_by("lost_satelite", "first_line").over(
        Window.partitionBy(*KEY)
    )
    return (
        filter_complete_keys(
            filter_state(SourceTables(spark, source)["foco_linha"], state)
        )
        .where(null_if_missing(F.col("satelite")).isNotNull())
        .groupBy(*KEY, F.col("satelite").alias("lost_satelite"))
        .agg(F.min("linha_id").alias("first_line"))
        .withColumn("kept_satelite", kept_satellite)
        .where(F.col("kept_satelite") != F.col("lost_satelite"))
        .groupBy("kept_satelite", "lost_satelite")
        .agg(
            F.count("*").alias("lost_keys"),
            F.min("data").alias("first_at"),
            F.max("data").alias("last_at"),
        )
    )


def feed_arrival_delay(spark: SparkSession, source: str) -> DataFrame:
    """Report each feed period's arrival delay in hours and its out-of-period detection count."""
    date_key = F.replace(F.col("data").cast("date").cast("string"), F.lit("-"))
    delays = (
        SourceTables(spark, source)["foco_linha"]
        .select("linha_id", *PERIOD_KEY, "recebido_em", "data_hora_gmt")
        .distinct()
        .withColumn("data", parse_timestamp(F.col("data_hora_gmt")))
        .withColumn("hours", elapsed(F.col("data"), F.col("recebido_em"), HOUR))
    )
    return (
        histogram(
            delays,
            PERIOD_KEY,
            "hours",
            outside=F.count_if(~date_key.startswith(F.col("periodo"))),
        )
        .groupBy(*PERIOD_KEY)
        .agg(
            F.sum("frequency").alias("lines"),
            quantile("hours", 50).alias("median_hours"),
            quantile("hours", 95).alias("p95_hours"),
            F.max("hours").alias("max_hours"),
            F.sum("outside").alias("outside_period"),
        )
        .where(F.col("lines") > 0)
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Compute ``lines.distinct()`` with the feed columns packed into one string for the shuffle.

    As separate columns, short values take about as many bytes in offsets and padding as in data.
    Lines that would not round-trip through the packed string fall back to an array.
    """
    separator, null_marker = "\x1f", "\x00"
    other_cols = [name for name in lines.columns if name not in FEED_COLUMNS]
    values = F.array(*FEED_COLUMNS)
    content = F.concat_ws(" ", *FEED_COLUMNS)
    can_pack = (
        F.is_valid_utf8(content)
        & ~content.contains(separator)
        & ~content.contains(null_marker)
    )
    unpacked_cols = {
        name: F.coalesce(
            F.col("apart")[i], F.nullif(F.col("split")[i], F.lit(null_marker))
        )
        for i, name in enumerate(FEED_COLUMNS)
    }
    return (
        lines.withColumn(
            "text", F.when(can_pack, F.array_join(values, separator, null_marker))
        )
        .select(*other_cols, "text", F.when(F.isnull("text"), values).alias("apart"))
        .distinct()
        .withColumn("split", F.split("text", separator))
        .withColumns(unpacked_cols)
        .select(*lines.columns)
    )


def feed_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile raw columns per feed: missing, padded and distinct counts, max length and mode."""
    value, count = F.col("value"), F.col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated"), value))
    )
    return (
        SourceTables(spark, source)["foco_linha"]
        .select("linha_id", "feed", *FEED_COLUMNS)
        .transform(_deduplicate_lines)
        .unpivot("feed", list(FEED_COLUMNS), "column_name", "cell")
        .groupBy("feed", "column_name", null_if_missing(F.col("cell")).alias("value"))
        .count()
        .groupBy("feed", "column_name")
        .agg(
            F.sum(count).alias("lines"),
            count_where(value.isNull()).alias("missing"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias("padded"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["negated"]).alias("top_count"),
        )
    )


def state_filter_losses(
    spark: SparkSession, source: str, *, state: str = STATE
) -> DataFrame:
    """Count detections that the exact-match state filter drops because of spelling variants."""
    lines = SourceTables(spark, source)["foco_linha"]
    is_exact = F.col("estado") == state
    return (
        filter_complete_keys(
            lines.where(
                is_exact | (fold_name(F.col("estado")) == fold_name(F.lit(state)))
            )
        )
        .groupBy(*KEY, "feed", "estado")
        .agg(F.count_distinct(F.when(~is_exact, F.col("linha_id"))).alias("lines"))
        # Each window partition has one row per feed and spelling.
        .withColumn("is_carried", F.bool_or(is_exact).over(Window.partitionBy(*KEY)))
        .where(~is_exact)
        .groupBy("feed", "estado")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("distinct_keys"),
            F.count_if(~F.col("is_carried")).alias("lost_keys"),
        )
    )


def resent_feed_files(spark: SparkSession, source: str) -> DataFrame:
    """Find deliveries that are exact duplicates of an earlier file with the same name.

    Files are compared by checksum, so their content is never shuffled.
    """
    file_key = ["nome", "sha256"]
    files = checkpoint(
        SourceTables(spark, source)["foco_arquivo"]
        .dropna(subset="conteudo")
        .withColumns(
            {"sha256": F.sha2("conteudo", 256), "size_bytes": F.length("conteudo")}
        )
        .drop("conteudo")
    )
    first_delivery = F.min(F.struct("recebido_em", "arquivo_id")).alias("first")
    return (
        salted_join(files, files.groupBy(*file_key).agg(first_delivery), file_key)
        .where(F.col("arquivo_id") != F.col("first.arquivo_id"))
        .select(
            "arquivo_id",
            "nome",
            F.col("size_bytes").cast("long"),
            F.col("first.arquivo_id").alias("original_arquivo_id"),
            elapsed(F.col("first.recebido_em"), F.col("recebido_em"), HOUR).alias(
                "hours_after"
            ),
        )
    )


def misplaced_hotspots(
    spark: SparkSession, source: str, *, box: BoundingBox = STATE_BOX
) -> DataFrame:
    """Find stored detections outside the state's bounding box, as ingestion has no range check.

    ``fault`` is ``swapped`` or ``sign`` if swapping the coordinates or flipping signs puts the
    detection inside the box, at ``likely_lat`` and ``likely_lon``; otherwise it is ``unexplained``.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def try_repair(fault: str, new_lat: Column, new_lon: Column) -> Column:
        coords = new_lat.alias("likely_lat"), new_lon.alias("likely_lon")
        return F.when(
            box.contains(new_lat, new_lon),
            F.struct(F.lit(fault).alias("fault"), *coords),
        )

    sign_repairs = [
        try_repair("sign", *coords)
        for coords in ((-lat, lon), (lat, -lon), (-lat, -lon))
    ]
    return (
        SourceTables(spark, source)["foco_calor"]
        .where(~box.contains(lat, lon))
        .withColumn(
            "repair", F.coalesce(try_repair("swapped", lon, lat), *sign_repairs)
        )
        .select("id", *KEY, "municipio", "repair.*")
        .fillna({"fault": "unexplained"})
    )
