"""Test loading files and lines into the hotspot table."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from emberdesk.operators.keys import new_keys
from emberdesk.plans.feeds import lines
from emberdesk.sinks.hotspot_table import KEY, LABEL_MAX_LENGTHS, HotspotTable
from emberdesk.sinks.table import Table
from emberdesk.sources.feeds import due_days
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import Location
from tests.feeds import by_hand
from tests.support import (
    as_rows,
    assert_same_rows,
    select_columns,
    get_executed_plan,
    settings,
    read_table_rows,
    write_tables,
)

VALUE_COLUMNS = (*KEY, *LABEL_MAX_LENGTHS, "x", "y")

# Synthetic file: a latitude that rounds to a duplicate key, one that rounds to a new key, two
# non-matching states, two incomplete lines, a missing biome and an out-of-range latitude.
ONE_DAY_CSV = """\
lat,lon,data_hora_gmt,satelite,municipio,estado,pais,bioma
-12.1234561,-41.5,2024-01-02 03:04:05,SAT_B,SÃO TOMÉ,BAHIA,Brasil,Cerrado
-12.1234564,-41.5,2024-01-02 03:04:05,SAT_A,SÃO TOMÉ,BAHIA,Brasil,Cerrado
-12.1234565,-41.5,2024-01-02 03:04:05,SAT_A,SÃO TOMÉ,BAHIA,Brasil,Cerrado
-15.0,-49.0,2024-01-02 04:00:00,SAT_A,LONGE,GOIÁS,Brasil,Cerrado
-11.0,-40.0,2024-01-02 04:00:00,SAT_A,PERTO,Bahia,Brasil,Caatinga
,-40.0,2024-01-02 04:00:00,SAT_A,PERTO,BAHIA,Brasil,Caatinga
-11.0,-40.0,2024-02-30 04:00:00,SAT_A,PERTO,BAHIA,Brasil,Caatinga
-11.0,-40.0,2024-01-02 05:00:00,SAT_A,PERTO,BAHIA,Brasil,
95.0,-40.0,2024-01-02 06:00:00,SAT_A,PERTO,BAHIA,Brasil,Caatinga
"""


def read_feed_files(source: str, *feeds: str) -> list[dict]:
    return [
        file
        for file in read_table_rows(source, "foco_arquivo")
        if file["feed"] in feeds
        and (file["feed"] != "anual" or file["periodo"] <= "2024")
    ]


def assert_incremental_ids(rows: list[dict], existing_by_key: dict) -> None:
    assert len({row["id"] for row in rows}) == len(rows)
    max_id = max((row["id"] for row in existing_by_key.values()), default=0)
    for row in rows:
        existing_row = existing_by_key.get(by_hand.key_of(row))
        assert row["id"] == existing_row["id"] if existing_row else row["id"] > max_id


@pytest.mark.parametrize(
    ("as_of", "periods"),
    [
        (date(2024, 1, 1), ["2023"]),
        (date(2024, 3, 1), ["2023", "202401", "202402"]),
        (date(2024, 2, 3), ["2023", "202401", "20240201", "20240202"]),
    ],
)
def test_due_periods_end_one_day_before_as_of_date(spark, as_of, periods):
    assert (
        sorted({row["periodo"] for row in as_rows(due_days(spark, as_of, 2023))})
        == periods
    )


def test_append_pushes_down_batch_date_filters(spark, tmp_path, monkeypatch):
    def make_batch(*timestamps: datetime):
        rows = [
            {"id": 1, "lat": Decimal(0), "lon": Decimal(0), "data": ts}
            for ts in timestamps
        ]
        source = write_tables(tmp_path / str(len(timestamps)), foco_calor=rows)
        return SourceTables(spark, source)["foco_calor"]

    def new_keys_spy(incoming_df, existing_df, *args):
        plans.append(get_executed_plan(existing_df))
        return new_keys(incoming_df, existing_df, *args)

    table, plans = HotspotTable(spark, tmp_path), []
    end_of_day = datetime(2024, 5, 6, 23, 59, 59, 999_999)
    table.inherit(write_tables(tmp_path))
    table.insert_ignore(make_batch(end_of_day), ["id"])
    monkeypatch.setattr("emberdesk.sinks.hotspot_table.new_keys", new_keys_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        inserted_df = table.insert_ignore(
            make_batch(datetime(2003, 1, 9), datetime(2024, 5, 5), end_of_day), ["id"]
        )
    assert inserted_df.count() == 2
    stored_filters, inherited_filters = re.findall(r"PushedFilters: \[(.*)\]", plans[0])
    for pushed_filters in (stored_filters, inherited_filters):
        days = re.findall(r"data,([\d-]+)T", pushed_filters.partition("Or(And(")[2])
        assert days == ["2003-01-09", "2003-01-09", "2024-05-05", "2024-05-06"]


def test_append_preserves_line_order_and_is_idempotent(
    spark, odd, as_if_huge, tmp_path
):
    existing_by_key = by_hand.stored(odd)
    expected = {}
    for line in sorted(
        read_table_rows(odd, "foco_linha"), key=lambda line: line["linha_id"]
    ):
        line = {
            k: None if v in ("", "NA", "NaN", "null") else v for k, v in line.items()
        }
        row = (
            line["estado"] == "BAHIA"
            and by_hand.is_complete(line)
            and by_hand.parse_detection(line)
        )
        if row and by_hand.key_of(row) not in existing_by_key:
            expected.setdefault(
                by_hand.key_of(row), {"linha_id": line["linha_id"], **row}
            )

    rows = as_rows(
        lines.append_new_hotspots(spark, odd, target=str(tmp_path)).orderBy("id")
    )
    assert select_columns(rows, ("linha_id", *VALUE_COLUMNS)) == list(expected.values())
    assert_incremental_ids(rows, existing_by_key)
    assert lines.append_new_hotspots(spark, odd, target=str(tmp_path)).isEmpty()


def test_in_state_lines_are_either_valid_or_quarantined(spark, odd, tmp_path):
    verdicts_df = lines.validate_hotspot_lines(spark, odd, target=str(tmp_path))
    valid_df, quarantine_df = (
        Table(spark, tmp_path / name).read() for name in ("valid", "quarantine")
    )
    expected_valid_df = verdicts_df.where("verdict = 'ok'").drop("verdict")
    assert_same_rows(valid_df.select("linha_id", *KEY), expected_valid_df)
    verdicts_by_id = {r["linha_id"]: r["verdict"] for r in as_rows(verdicts_df)}
    lines_by_id = {
        line["linha_id"]: line for line in read_table_rows(odd, "foco_linha")
    }
    expected = [
        {**lines_by_id[i], "verdict": v}
        for i, v in verdicts_by_id.items()
        if v not in ("ok", "other_state")
    ]
    assert_same_rows(quarantine_df, expected)
