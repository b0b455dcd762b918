"""Tests for tables, snapshots and scratch space."""

import csv
import random
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberdesk import storage
from emberdesk.sinks import keyed_table
from emberdesk.sinks.snapshots import SnapshotStore
from emberdesk.sinks.table import ConcurrentWriteError, Table
from tests.support import make_df, values


@pytest.fixture
def snapshots(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(storage.Location(spark, str(tmp_path)), "report")


def make_failing_df(spark):
    """Return a DataFrame that raises when its last row is evaluated."""
    return spark.range(9, numPartitions=1).where(
        F.assert_true(F.col("id") < 8).isNull()
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(2))
    with pytest.raises(PySparkException):
        Table(spark, tmp_path).replace(make_failing_df(spark))
    assert values(Table(spark, tmp_path).read()) == [(0,), (1,)]


def test_replace_isolates_existing_readers_and_retains_old_files(spark, tmp_path):
    old_df = Table(spark, tmp_path).replace(spark.range(1))
    new_df = Table(spark, tmp_path).replace(spark.range(5, 6))
    assert (values(old_df), values(new_df)) == ([(0,)], [(5,)])
    (unused_folder,) = Table(spark, tmp_path).unused_folders()
    assert values(spark.read.parquet(unused_folder)) == [(0,)]


def test_append_rejects_concurrent_write_and_schema_mismatch(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(1))
    with pytest.raises(ValueError, match="the table holds"):
        first_writer.append(spark.range(1).toDF("other"))
    assert values(Table(spark, tmp_path).read()) == [(0,)]


def test_partitions_are_replaced_by_exact_value(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="part")
    table.replace(
        make_df(spark, [(1, "a"), (11, "b"), (2, "c")], "part int, name string")
    )
    table.replace_partitions(
        make_df(spark, [(1, "d")], "part int, name string"), [1, 2]
    )
    assert values(table.read()) == [(1, "d"), (11, "b")]


def test_upsert_replaces_all_rows_for_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("emberdesk.sinks.table._APPENDS_PER_LOOK", 2)

    def upsert(rows: list[tuple], delete_keys: str = "") -> list:
        table = keyed_table.KeyedTable(spark, tmp_path, ["key"])
        delete_keys_df = make_df(spark, zip(delete_keys), "key string")
        table.upsert(make_df(spark, rows, "n int, key string"), cleared=delete_keys_df)
        return values(table.read())

    upsert([(1, "a"), (2, "a"), (3, "b"), (4, "c")])
    assert upsert([(5, "a"), (6, "d"), (6, "d")], "b") == [
        (4, "c"),
        (5, "a"),
        (6, "d"),
        (6, "d"),
    ]
    assert upsert([(7, "b")], "bd") == [(4, "c"), (5, "a"), (7, "b")]
    assert upsert([(7, "b")], "bd") == [(4, "c"), (5, "a"), (7, "b")]


def test_small_upserts_do_not_compact_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("emberdesk.sinks.table._APPENDS_PER_LOOK", 1)
    table = keyed_table.KeyedTable(spark, tmp_path, ["id"])
    for row_count, expected_folder_count in [(20_000, 1), (1, 2), (1, 3), (15_000, 1)]:
        table.upsert(spark.range(row_count, numPartitions=1))
        assert len(Table(spark, tmp_path).folders) == expected_folder_count


def test_snapshot_round_trips_special_characters(spark, snapshots, tmp_path):
    # Generate random text from characters that CSV writers often mishandle.
    rng, characters = (
        random.Random(4),
        ";\"\\\n\r\t #'é🔥\N{BYTE ORDER MARK}\N{LINE SEPARATOR}a",
    )
    texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(6_000)
    ]
    rows = list(zip(texts[::2], texts[1::2]))
    name = snapshots.export(
        make_df(spark, rows, "`Área` string, b string"), datetime(2025, 1, 2, 3)
    )
    assert values(snapshots.read(["a", "b"]).drop("snapshot")) == sorted(rows)

    csv_reader_rows = []
    for part in sorted((tmp_path / name).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file, delimiter=";")
        assert header == ["Área", "b"]
        csv_reader_rows += map(tuple, records)
    assert csv_reader_rows == rows


def test_failed_export_leaves_no_files(spark, snapshots, tmp_path):
    with pytest.raises(PySparkException):
        snapshots.export(make_failing_df(spark), datetime(2025, 1, 2))
    assert list(tmp_path.iterdir()) == []


def test_retain_archives_snapshots_from_other_days_and_ignores_unrelated_files(
    snapshots, tmp_path
):
    retained = [
        "20250102_000000_report.csv",
        "20250102_235959_report.csv",
        "20250101_000000_other.csv",
    ]
    archived = [
        "20250101_235959_report.csv",
        "20250103_000000_report.csv",
        "undated_report.csv",
    ]
    for name in retained + archived:
        (tmp_path / name).write_text(name)
    assert snapshots.retain(date(2025, 1, 2)) == archived
    assert {path.name for path in tmp_path.iterdir()} == set(retained)
    archive_dir = Path(f"{tmp_path}-retired")
    assert sorted(path.read_text() for path in archive_dir.iterdir()) == archived


def test_scratch_files_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with storage.scratch_scope(spark):
        (file,) = storage.stage(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(urlparse(file).path)
        assert path.is_relative_to(
            urlparse(storage.get_checkpoint_folder(spark).uri).path
        )
        assert path.exists()
    assert not path.exists()
    assert storage.get_checkpoint_folder(spark).exists()
