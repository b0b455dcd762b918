"""Streaming jobs produce the same tables despite restarts, replayed batches and late data."""

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from emberdesk.schemas import SCHEMAS
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables
from emberdesk.specifications import sql_for
from emberdesk.streaming import cases, feeds, fires
from emberdesk.streaming.journal import Journal
from emberdesk.streaming.runs import run_available_now
from tests.support import (
    as_rows,
    assert_same_rows,
    get_executed_plan,
    run_sql,
    settings,
    values,
    write_tables,
)


def fail_after_second_batch(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch a method to fail once, after the second batch is written but before it is checkpointed."""
    original = getattr(target_class, method_name)
    calls = []

    def fail_on_second_call(*args, **kwargs):
        calls.append(original(*args, **kwargs))
        if len(calls) == 2:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target_class, method_name, fail_on_second_call)


def deliver(source: Path, table_name: str, edge_case_dir: str, shards: range) -> str:
    """Split an edge-case table into four shards and write the given ones to `source`, one file each."""
    rows = pq.read_table(f"{edge_case_dir}/{table_name}.parquet")
    folder = source / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    for shard in shards:
        pq.write_table(rows[shard::4], folder / f"{shard}.parquet")
    return str(source)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cases.stream_case_positions, "movimento_processo"),
        (cases.stream_unit_deadlines, "movimento_processo"),
        (fires.stream_hotspot_hourly_counts, "foco_linha"),
        (fires.stream_fire_alert_episodes, "foco_linha"),
        (feeds.stream_daily_monthly_confirmation, "foco_linha"),
    ],
)
def test_restart_replays_batch_idempotently_and_processes_new_files(
    spark, odd, tmp_path, monkeypatch, job, table
):
    fail_after_second_batch(monkeypatch, KeyedTable, "upsert")
    monkeypatch.setattr("emberdesk.sinks.table._APPENDS_PER_LOOK", 2)
    options = {"batch_bytes": 1, "target": str(tmp_path / "out")}
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, deliver(tmp_path, table, odd, range(3)), **options)
    result_df = job(spark, deliver(tmp_path, table, odd, range(3, 4)), **options)
    assert_same_rows(result_df, run_sql(sql_for(job), odd))
    assert len(list((tmp_path / "out").glob("progress*"))) == 1


def test_rewritten_or_restaged_source_is_fully_reprocessed(spark, tmp_path):
    def make_moves(case_ids: str) -> list[dict]:
        defaults = {"data_hora": datetime(2024, 1, 1), "excluido": 0}
        return [
            {"move_id": n, "processo_id": case_id, **defaults}
            for n, case_id in enumerate(case_ids)
        ]

    def count_moves(source: str) -> list:
        positions = cases.stream_case_positions(
            spark, source, target=str(tmp_path / "out")
        )
        return values(positions.select("processo_id", "moves"))

    assert count_moves(write_tables(tmp_path, movimento_processo=make_moves("ab"))) == [
        ("a", 1),
        ("b", 1),
    ]
    assert count_moves(
        write_tables(tmp_path, movimento_processo=make_moves("aac"))
    ) == [("a", 2), ("c", 1)]
    staged = SourceTables(spark, tmp_path)["movimento_processo"].where("move_id > 0")
    Table(spark, tmp_path / "movimento_processo").replace(staged)
    assert count_moves(str(tmp_path)) == [("a", 1), ("c", 1)]


def test_journal_read_skips_keys_not_in_batch(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), ["id"], vicinity=F.col("id"))
    journal.add(spark.range(1_000), batch_id=0)
    _, entries = journal.add(spark.range(7, 9), batch_id=1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert "PushedFilters: [In(_shelf, [" in get_executed_plan(entries)
    assert values(entries) == [(7, 0), (7, 1), (8, 0), (8, 1)]


class FakeStreamSource:
    """A file-based stream of a source table that tests append rows to incrementally."""

    def __init__(self, spark, folder, table_name: str):
        self._folder, self._table = folder, table_name
        (folder / "inbox").mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(folder / "inbox")
        )

    def deliver(self, rows: list[dict]) -> None:
        write_tables(self._folder / "outbox", **{self._table: rows})
        file_index = len(list((self._folder / "inbox").iterdir()))
        staged_file = self._folder / "outbox" / f"{self._table}.parquet"
        staged_file.rename(self._folder / "inbox" / f"{file_index}.parquet")


def test_late_arriving_move_retracts_overdue_alert(spark, tmp_path):
    source = FakeStreamSource(spark, tmp_path, "movimento_processo")
    target = str(tmp_path / "out")

    def process_move(move_id: int, event_time: datetime, area: str) -> None:
        move = {
            "processo_id": "c",
            "data_hora": event_time,
            "area_usuario_destino_id": area,
        }
        source.deliver([{"move_id": move_id, "excluido": 0, **move}])
        run_available_now(
            cases.keep_unit_deadlines(source.stream, target, areas=["in"])
        )

    def get_resolution_times(as_of: date) -> list:
        return [
            row["resolved_at"]
            for row in as_rows(cases.find_overdue_moves(spark, target, as_of))
        ]

    process_move(1, datetime(2024, 1, 1), "in")
    assert (
        get_resolution_times(date(2024, 1, 31)),
        get_resolution_times(date(2024, 2, 1)),
    ) == ([], [None])
    process_move(2, datetime(2024, 3, 1), "out")
    assert (
        get_resolution_times(date(2024, 3, 1)),
        get_resolution_times(date(2025, 1, 1)),
    ) == ([None], [datetime(2024, 3, 1)])
    process_move(3, datetime(2024, 1, 31), "out")
    assert get_resolution_times(date(2025, 1, 1)) == []


def test_late_arriving_detection_merges_two_episodes(spark, tmp_path):
    source = FakeStreamSource(spark, tmp_path, "foco_linha")
    target = str(tmp_path / "out")
    location = {"lat": "-12", "lon": "-41", "estado": "BAHIA"}

    def ingest_and_get_episode_sizes(hours: list[int]) -> list[int]:
        times = [datetime(2024, 9, 1) + timedelta(hours=hour) for hour in hours]
        source.deliver([{**location, "data_hora_gmt": str(time)} for time in times])
        run_available_now(fires.keep_fire_alerts(source.stream, target))
        return sorted(
            row["detections"]
            for row in as_rows(fires.alert_table(spark, target).read())
        )

    assert ingest_and_get_episode_sizes([0, 1, 2, 3, 4, 52, 53, 54, 55, 56]) == [5, 5]
    assert ingest_and_get_episode_sizes([28, 4]) == [11]


@pytest.mark.parametrize(
    ("keep", "table", "operators"),
    [
        (
            fires.keep_hourly_counts,
            fires.count_table,
            [("dedupe",), ("stateStoreSave",)],
        ),
        (fires.keep_fire_alerts, fires.alert_table, [("dedupe",)]),
    ],
)
def test_deduplicates_detections_using_spark_state_store(
    spark, tmp_path, keep, table, operators
):
    source = FakeStreamSource(spark, tmp_path, "foco_linha")
    target = str(tmp_path / "out")
    # Synthetic detections, three of which appear in both batches.
    location = {"lat": "-12", "lon": "-41", "estado": "BAHIA"}
    for minutes in (range(5), range(2, 7)):
        source.deliver(
            [{**location, "data_hora_gmt": f"2024-09-01 00:0{n}:00"} for n in minutes]
        )
        run_available_now(keep(source.stream, target))
    assert values(table(spark, target).read().select("detections")) == [(7,)]
    assert not Path(target, "progress", "seen").exists()
    state = spark.read.format("state-metadata").load(f"{target}/progress/checkpoint")
    assert values(state.select("operatorName")) == operators
