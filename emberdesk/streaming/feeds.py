"""Streaming jobs that load feed files into the hotspot table and confirm daily feed lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberdesk.defaults import STATE
from emberdesk.functions.times import epoch_day
from emberdesk.operators.timeline import Timeline, running_min
from emberdesk.plans.feeds.cleaning import filter_state, filter_complete_keys
from emberdesk.plans.feeds.loads import Loader
from emberdesk.sinks.hotspot_table import KEY, LABEL_MAX_LENGTHS, HotspotTable
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sources.feeds import DAILY, MONTHLY, is_feed
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint_with_metrics, new_scratch_path
from emberdesk.streaming.journal import Journal
from emberdesk.streaming.runs import (
    BATCH_BYTES,
    PROGRESS_FOLDER,
    run_available_now,
    foreach_batch_writer,
    read_table_stream,
    merge_batch,
)

CONFIRMATION_PERIOD = timedelta(days=45)


def stream_hotspots(
    deliveries_df: DataFrame,
    target: str,
    state: str = STATE,
    progress: str = PROGRESS_FOLDER,
) -> DataStreamWriter:
    """Build a writer that loads deliveries into ``foco_calor`` and ``audit`` under ``target``.

    The table is the only state. Replaying a batch is idempotent because its keys already exist.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        Loader(batch_df.sparkSession, target, state).append(batch_df)

    return foreach_batch_writer(deliveries_df, f"{target}/{progress}", load_batch)


def stream_hotspot_files(
    spark: SparkSession,
    source: str,
    *,
    state: str = STATE,
    batch_bytes: int = BATCH_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Stream the daily and monthly files into a hotspot table seeded from the source table.

    ``is_new`` flags rows inserted since the stream first started.
    """
    target = target or new_scratch_path(spark, "fires")
    table = HotspotTable(spark, target)
    table.inherit(source)
    is_new = F.col("id") > table.mark("last_id_before_stream")
    files_df, progress = read_table_stream(
        SourceTables(spark, source), "foco_arquivo", target, batch_bytes, state
    )
    run_available_now(
        stream_hotspots(
            files_df.where(is_feed(DAILY, MONTHLY)), target, state, progress
        )
    )
    return (
        HotspotTable(spark, target)
        .read()
        .select("id", *KEY, *LABEL_MAX_LENGTHS, is_new.alias("is_new"))
    )


def confirmation_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``stream_confirmations``."""
    return KeyedTable(spark, f"{target}/confirmations", ["linha_id"])


def confirm_daily_lines(lines_df: DataFrame) -> DataFrame:
    """Match each daily line to the next monthly line with the same key.

    The monthly line must arrive at the same time or at most ``CONFIRMATION_PERIOD`` later.
    Joining the feeds would cause a row explosion on hot keys, so both are ordered on a single
    timeline, where a reverse running minimum finds the next monthly line.
    """
    lines_df, metrics = checkpoint_with_metrics(lines_df.distinct())
    monthly_at = F.when(F.col("is_monthly"), F.col("received_at"))
    is_within_period = F.col("next_monthly") - F.col("received_at") <= F.lit(
        CONFIRMATION_PERIOD
    )
    return (
        Timeline.of(
            lines_df, KEY, ["received_at", "is_monthly", "linha_id"], metrics["rows"]
        )
        .annotate(next_monthly=running_min(monthly_at, backwards=True))
        .rows.where(~F.col("is_monthly"))
        .select(
            "linha_id",
            "received_at",
            F.when(is_within_period, F.col("next_monthly")).alias("confirmed_at"),
        )
    )


def stream_confirmations(
    daily_df: DataFrame,
    monthly_df: DataFrame,
    target: str,
    state: str = STATE,
    progress: str = PROGRESS_FOLDER,
) -> DataStreamWriter:
    """Build a writer that maintains ``confirmations`` under ``target`` from both feed streams."""
    spark = daily_df.sparkSession
    is_monthly = is_feed(MONTHLY)
    lines_df = filter_complete_keys(
        filter_state(daily_df.unionByName(monthly_df), state)
    ).select(
        *KEY,
        F.col("recebido_em").alias("received_at"),
        is_monthly.alias("is_monthly"),
        F.when(~is_monthly, F.col("linha_id")).alias("linha_id"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(
            spark, f"{target}/{progress}/sightings", KEY, epoch_day(F.col("data"))
        )
        _, history_df = journal.add(batch_df.distinct(), batch_id)
        confirmations_df = confirm_daily_lines(history_df.drop("batch_id"))
        merge_batch(confirmation_table(spark, target), confirmations_df, batch_id)

    return foreach_batch_writer(lines_df, f"{target}/{progress}", upsert_batch)


def stream_daily_monthly_confirmation(
    spark: SparkSession,
    source: str,
    *,
    state: str = STATE,
    batch_bytes: int = BATCH_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Stream both feeds to determine which provisional daily lines the monthly feed confirms."""
    target = target or new_scratch_path(spark, "feeds")
    lines_df, progress = read_table_stream(
        SourceTables(spark, source), "foco_linha", target, batch_bytes, state
    )
    daily_df, monthly_df = (lines_df.where(is_feed(feed)) for feed in (DAILY, MONTHLY))
    run_available_now(
        stream_confirmations(daily_df, monthly_df, target, state, progress)
    )
    return confirmation_table(spark, target).read()
