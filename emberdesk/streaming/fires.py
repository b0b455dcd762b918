"""Streaming jobs that compute hourly detection counts and fire alerts from feed lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberdesk.defaults import STATE
from emberdesk.functions.geometry import CELL_COLUMNS, grid_cell
from emberdesk.functions.times import DAY, epoch_day, hour_start
from emberdesk.plans.feeds.cleaning import filter_state, filter_complete_keys
from emberdesk.sinks.hotspot_table import KEY
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint, new_scratch_path
from emberdesk.streaming.journal import Journal
from emberdesk.streaming.runs import (
    BATCH_BYTES,
    PROGRESS_FOLDER,
    run_available_now,
    foreach_batch_writer,
    read_table_stream,
    merge_batch,
)

# Minimum number of detections for an episode to trigger an alert.
ALERT_DETECTIONS = 5

# Checkpoints with a different state layout cannot be resumed, so changing this resets the stream.
_STATE_LAYOUT = "distinct detections"


def _distinct_detections(lines: DataFrame, state: str) -> DataFrame:
    """Deduplicate valid lines by location and timestamp, however late the duplicates arrive."""
    return (
        filter_complete_keys(filter_state(lines, state))
        .select(*KEY)
        .dropDuplicates(list(KEY))
    )


def count_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``keep_hourly_counts``."""
    return KeyedTable(spark, f"{target}/counts", ["hour", *CELL_COLUMNS])


def keep_hourly_counts(
    lines: DataFrame, target: str, state: str = STATE, progress: str = PROGRESS_FOLDER
) -> DataStreamWriter:
    """Build a writer for ``counts`` under ``target``: detections per hour and one-degree cell."""
    counts_df = (
        _distinct_detections(lines, state)
        .groupBy(hour_start(F.col("data")).alias("hour"), *grid_cell(1))
        .agg(F.count("*").alias("detections"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(count_table(lines.sparkSession, target), batch_df, batch_id)

    return foreach_batch_writer(
        counts_df, f"{target}/{progress}", upsert_batch, mode="update"
    )


def stream_hotspot_hourly_counts(
    spark: SparkSession,
    source: str,
    *,
    state: str = STATE,
    batch_bytes: int = BATCH_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed lines into hourly counts of distinct detections per grid cell."""
    target = target or new_scratch_path(spark, "hourly")
    tables = SourceTables(spark, source)
    lines, progress = read_table_stream(
        tables, "foco_linha", target, batch_bytes, state, _STATE_LAYOUT
    )
    run_available_now(keep_hourly_counts(lines, target, state, progress))
    return count_table(spark, target).read()


def summarise_days(detections_df: DataFrame) -> DataFrame:
    """Return the detection count, latest timestamp and earliest timestamps per cell and day.

    Counting and ranking run separately so that each can be reduced map-side before its shuffle.
    """
    group_cols = [*CELL_COLUMNS, "day"]
    gridded_df = checkpoint(
        detections_df.select(
            *grid_cell(10), epoch_day(F.col("data")).alias("day"), "data"
        )
    )
    earliest_df = (
        gridded_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy("data")),
        )
        .where(F.col("place") <= ALERT_DETECTIONS)
        .groupBy(*group_cols)
        .agg(F.collect_list("data").alias("earliest"))
    )
    agg_exprs = F.count("*").alias("detections"), F.max("data").alias("last_at")
    return gridded_df.groupBy(*group_cols).agg(*agg_exprs).join(earliest_df, group_cols)


def find_episodes(daily_summaries_df: DataFrame) -> DataFrame:
    """Sessionize each cell's daily summaries into episodes, splitting on gaps over 24 hours.

    Such a gap cannot occur within a day, so the window functions need only one row per day.
    """
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("day")
    earliest = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest"))), 1, ALERT_DETECTIONS
    )
    continues_episode = F.col("earliest")[0] - F.lag("last_at").over(
        cell_window
    ) <= F.lit(DAY)
    agg_exprs = [
        earliest.alias("earliest"),
        F.max("last_at").alias("last_at"),
        F.sum("detections").alias("detections"),
    ]
    return (
        daily_summaries_df.groupBy(*CELL_COLUMNS, "day")
        .agg(*agg_exprs)
        .withColumn("starts", ~continues_episode.eqNullSafe(True))
        .withColumn("episode", F.count_if("starts").over(cell_window))
        .groupBy(*CELL_COLUMNS, "episode")
        .agg(*agg_exprs)
        .where(F.col("detections") >= ALERT_DETECTIONS)
        .select(
            *CELL_COLUMNS,
            F.col("earliest")[0].alias("started_at"),
            F.col("last_at").alias("ended_at"),
            F.col("earliest")[ALERT_DETECTIONS - 1].alias("alert_at"),
            "detections",
        )
    )


def alert_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``keep_fire_alerts``."""
    return KeyedTable(spark, f"{target}/alerts", CELL_COLUMNS)


def keep_fire_alerts(
    lines: DataFrame, target: str, state: str = STATE, progress: str = PROGRESS_FOLDER
) -> DataStreamWriter:
    """Build a writer for ``alerts`` under ``target``: sustained activity per 0.1-degree cell.

    Each batch replaces all episodes of the affected cells, as it may extend or merge any of them.
    """
    spark = lines.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(
            spark, f"{target}/{progress}/days", CELL_COLUMNS, F.struct(*CELL_COLUMNS)
        )
        _, daily_summaries_df = journal.add(summarise_days(batch_df), batch_id)
        merge_batch(
            alert_table(spark, target), find_episodes(daily_summaries_df), batch_id
        )

    return foreach_batch_writer(
        _distinct_detections(lines, state), f"{target}/{progress}", upsert_batch
    )


def stream_fire_alert_episodes(
    spark: SparkSession,
    source: str,
    *,
    state: str = STATE,
    batch_bytes: int = BATCH_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed lines into one alert per episode of sustained fire activity in a cell."""
    target = target or new_scratch_path(spark, "alerts")
    tables = SourceTables(spark, source)
    lines, progress = read_table_stream(
        tables, "foco_linha", target, batch_bytes, state, _STATE_LAYOUT
    )
    run_available_now(keep_fire_alerts(lines, target, state, progress))
    return alert_table(spark, target).read()
