"""Tests for column expressions, using synthetic edge-case values."""

import csv
import random
import unicodedata
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from emberdesk.functions import cells, geometry, text, times
from tests.support import as_rows, make_df


def evaluate(spark, function, values, data_type="string") -> list:
    result_col = function(F.col("value")).alias("result")
    df = make_df(spark, zip(values), f"value {data_type}").select(result_col)
    return [row["result"] for row in as_rows(df)]


def assert_examples(spark, function, examples: dict, data_type="string") -> None:
    assert (
        dict(zip(examples, evaluate(spark, function, examples, data_type))) == examples
    )


def test_parse_degrees_rounds_half_away_from_zero(spark):
    valid = {
        " -12.1234565 ": "-12.123457",
        "+0.0000005": "0.000001",
        "1." + "0" * 6 + "4" + "9" * 60: "1",
        "0" * 50 + "7": "7",
        "9999.9999994": "9999.999999",
    }
    invalid = [
        "9999.9999995",
        "-12,5",
        "1e2",
        ".5",
        "5.",
        "1\n",
        "\t1",
        "٣",
        "",
        "NaN",
        None,
    ]
    expected = {raw: Decimal(rounded) for raw, rounded in valid.items()}
    assert_examples(spark, cells.parse_degrees, expected | dict.fromkeys(invalid))


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2018/11/04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
    ]
    invalid += [
        "2024/01-01 00:00:00",
        "2024-01-01T00:00:00",
        " 2024-01-01 00:00:00",
        None,
    ]
    assert_examples(
        spark,
        cells.parse_timestamp,
        valid | dict.fromkeys([*invalid, "0000-01-01 00:00:00"]),
    )


def test_fold_name_strips_composed_and_decomposed_accents(spark):
    spellings = ["Conceição", " CONCEICAO  ", unicodedata.normalize("NFD", "conceição")]
    assert_examples(
        spark,
        text.fold_name,
        dict.fromkeys(spellings, "CONCEICAO") | {"d'Á b": "D'A B"},
    )


def test_points_round_trip_through_ewkt(spark):
    numbers = [
        0.0,
        -41.5,
        -12.1234561,
        1e-7,
        -1.25e-5,
        1e7,
        1.2345e22,
        5e-324,
        1.7e308,
        0.1 + 0.2,
    ]
    ewkt_strings = evaluate(
        spark, lambda x: geometry.point_ewkt(x, -x), numbers, "double"
    )
    assert ewkt_strings[3] == "SRID=4326;POINT(0.0000001 -0.0000001)"
    expected = [{"srid": 4326, "x": x, "y": -x} for x in numbers]
    assert evaluate(spark, geometry.point_from_ewkt, ewkt_strings) == expected


def test_ewkt_conversion_returns_null_for_non_finite_or_malformed_input(spark):
    expected_nulls = dict.fromkeys([None, float("nan"), float("inf"), float("-inf")])
    assert_examples(
        spark, lambda y: geometry.point_ewkt(F.lit(1.0), y), expected_nulls, "double"
    )
    assert_examples(spark, geometry.point_from_ewkt, {"POINT(1 2)": None, None: None})


def test_floor_div_rounds_toward_negative_infinity(spark):
    numbers = [-(2**62) - 1, -8, -7, -1, 0, 6, 2**62 + 3]
    assert_examples(
        spark, lambda n: geometry.floor_div(n, 7), {n: n // 7 for n in numbers}, "long"
    )


def test_time_functions_ignore_session_time_zone_dst(spark):
    dst_gap_time = datetime(2018, 11, 4, 0, 30, 0, 900_000)
    before_gap = times.timestamp_literal(datetime(2018, 11, 3, 23))
    for function, expected in [
        (times.clock_text, "2018-11-04 00:30:00"),
        (times.hour_start, datetime(2018, 11, 4)),
        (times.epoch_micros, 1_541_291_400_900_000),
        (lambda time: times.elapsed(before_gap, time, times.SECOND), 5400.9),
    ]:
        assert_examples(spark, function, {dst_gap_time: expected}, "timestamp_ntz")
