"""Test the fire reports on a few synthetic detections with hand-computed results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from emberdesk.plans.fires.places import hotspots_in_zones, nearest_hotspots_to_sites
from emberdesk.sources.tables import SourceTables
from tests.support import assert_values, make_df, write_tables

START = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)


def fire(
    time: str | datetime = START, lat: str = "0", lon: str = "0", **labels
) -> dict:
    time = datetime.fromisoformat(str(time))
    return {
        "data": time,
        "lat": Decimal(lat),
        "lon": Decimal(lon),
        "municipio": "M",
        **labels,
    }


def table(*detections: dict) -> dict:
    return {
        "foco_calor": [
            {"id": row_id, **row} for row_id, row in enumerate(detections, 1)
        ]
    }


def test_bulletin_lookback_handles_year_boundary_and_leap_day(run):
    days = [
        "2023-02-28",
        "2023-03-01",
        "2023-12-25",
        "2023-12-26",
        "2024-01-01",
        "2024-02-29",
    ]
    result_df = run(
        "hotspot_daily_bulletin", **table(*map(fire, days), fire(municipio=None))
    )
    assert_values(
        result_df.where("day >= '2024-01-01'"),
        [
            ("M", date(2024, 1, 1), 1, 0, 2, 1, 0),
            ("M", date(2024, 2, 29), 1, 0, 1, 2, 1),
        ],
    )


def test_rollup_distinguishes_null_biome_from_subtotal(run):
    result_df = run(
        "hotspot_biome_rollup", **table(fire(bioma="B"), fire(municipio=None))
    )
    assert_values(
        result_df.where("level in ('biome', 'total')").drop("year", "month"),
        [("biome", None, 1, 1, 0), ("biome", "B", 1, 1, 1), ("total", None, 2, 1, 1)],
    )


def test_top_ten_includes_ties_and_previous_rank_can_exceed_ten(run):
    tied_detections = [fire("2023-06-01", municipio=f"m{n}") for n in range(11)] * 2
    tables = table(*tied_detections, fire("2023-06-01"), fire(), fire(municipio=None))
    result_df = run("hotspot_top_municipalities", **tables)
    assert result_df.where("year = 2023").count() == 11
    assert_values(result_df.where("year = 2024"), [(2024, "M", 1, 1, 0.5, 12)])


def test_anomaly_baseline_zero_fills_only_covered_months(run):
    days = ["2020-01-05"] * 2 + ["2024-01-05"] * 3
    tables = table(*[fire(day, bioma="B") for day in days], fire("2022-01-05"))
    assert_values(
        run("hotspot_monthly_anomaly", **tables),
        [
            ("B", date(2020, 1, 1), 2, 0, None, None, False),
            ("B", date(2022, 1, 1), 0, 1, 2.0, None, False),
            ("B", date(2024, 1, 1), 3, 2, 1.0, math.sqrt(2), True),
        ],
    )


def test_streak_spans_year_boundary_and_reports_earliest_peak_day(run):
    result_df = run(
        "hotspot_burning_streaks",
        **table(fire("2023-12-31"), fire(), fire("2024-01-03")),
    )
    assert_values(
        result_df,
        [("M", date(2023, 12, 31), date(2024, 1, 1), 2, 2, date(2023, 12, 31))],
    )


def test_coverage_gap_requires_thirty_days_without_detections(run):
    detections = [
        fire(day, satelite="S") for day in ("2024-01-01", "2024-02-01", "2024-03-02")
    ]
    result_df = run(
        "satellite_coverage_gaps",
        **table(*detections, fire("2024-01-31"), fire("2024-02-01")),
    )
    assert_values(result_df, [("S", date(2024, 1, 1), date(2024, 2, 1), 30, 1)])


def test_density_grid_floors_coordinates_and_counts_diagonal_neighbours(run):
    result_df = run(
        "hotspot_density_grids", **table(fire(), fire(lat="-0.000001", lon="0.1"))
    )
    assert_values(
        result_df.where("cell_lat < 0").drop("year", "detections", "fire_days"),
        [(1, -1, 0, 2), (10, -1, 1, 2), (100, -1, 10, 1)],
    )


def test_cell_is_persistent_when_one_third_of_dates_are_off_season(run):
    days = [
        "2010-06-30",
        "2012-06-01",
        "2013-07-01",
        "2019-07-01",
        "2019-07-02",
        "2019-07-03",
    ]
    result_df = run(
        "recurrent_fire_cells", **table(*map(fire, days + days[-1:]), fire(lat="0.01"))
    )
    assert_values(result_df, [(0, 0, 7, 4, 2010, 2019, 3.0, 2, True)])


def test_diagonal_cells_at_twice_mean_density_form_one_zone(run):
    dense_detections = [fire(lon="0.05"), fire(lat="0.05")] * 4
    result_df = run(
        "dense_fire_zones",
        **table(*dense_detections, *[fire(lat=str(n)) for n in range(4)]),
    )
    assert_values(result_df, [(0, 1, 4, 0, 1, 2, 8), (1, 0, 4, 0, 1, 2, 8)])


def test_confirmation_time_and_distance_thresholds_are_inclusive(run):
    window_end = START + timedelta(hours=3)
    tables = table(
        fire(satelite="A"),
        fire(window_end, "0.006", "0.008", satelite="B"),
        fire(window_end, "-0.01", satelite="B"),
        fire(window_end + TICK, satelite="B"),
        fire(),
    )
    assert_values(
        run("cross_satellite_confirmation", **tables),
        [(1, 2, 1, 2), (2, 1, 1, 1), (3, 1, 1, 1), (4, 0, 0, None), (5, 0, 0, None)],
    )


def test_simultaneous_detections_are_both_ignitions(run):
    lookback = timedelta(hours=72)
    later_detections = fire(START + lookback, "0.02"), fire(
        START + 2 * lookback + TICK, "0.02"
    )
    result_df = run(
        "new_ignitions", **table(fire(), fire(lon="0.001"), *later_detections)
    )
    assert_values(result_df.select("id"), [(1,), (2,), (4,)])


def test_point_in_polygon_includes_boundary_and_excludes_concavity(spark, tmp_path):
    points = [
        ("0", "0"),
        ("1", "1"),
        ("1.5", "1.5"),
        ("1", "0.5"),
        ("1", "1.000001"),
        ("1", "-1"),
    ]
    source = write_tables(tmp_path, **table(*[fire(START, *point) for point in points]))
    polygon = [(0, 0), (2, 0), (1, 1), (2, 2), (0, 2)]
    vertices = [{"lon": Decimal(lon), "lat": Decimal(lat)} for lon, lat in polygon]
    schema = (
        "zone string, corners array<struct<lon: decimal(10,6), lat: decimal(10,6)>>"
    )
    zones_df = make_df(
        spark, [("notched", vertices), ("triangle", vertices[:3])], schema
    )
    assert_values(
        hotspots_in_zones(SourceTables(spark, source)["foco_calor"], zones_df),
        [("notched", 2024, 4, START, START), ("triangle", 2024, 2, START, START)],
    )


def test_nearest_hotspots_returns_all_at_any_distance_when_fewer_than_k(
    spark, tmp_path
):
    source = write_tables(
        tmp_path, **table(fire(lat="80"), fire(lat="3", lon="4"), fire(lon="-5"))
    )
    sites_df = make_df(
        spark, [("s", 0, 0)], "site string, lon decimal(10,6), lat decimal(10,6)"
    )
    nearest_df = nearest_hotspots_to_sites(
        SourceTables(spark, source)["foco_calor"], sites_df
    )
    expected = [(1, 2, 5.0), (2, 3, 5.0), (3, 1, 80.0)]
    assert_values(nearest_df.select("position", "id", "distance_degrees"), expected)


def test_fires_join_cases_by_normalized_name_and_lowest_municipality_id(run):
    municipalities = [
        {"municipio_id": code, "uf_id": "BA", "municipio": "Itá"}
        for code in ("2", "10")
    ]
    opened_at = datetime(2024, 1, 31)
    cases = [
        {"processo_id": code, "municipio_id": code, "data_formacao": opened_at}
        for code in ("10", "99")
    ]
    timestamps = [START - TICK, START, opened_at, opened_at, opened_at + TICK]
    tables = table(
        *[fire(ts, str(n), municipio=" ita ") for n, ts in enumerate(timestamps)]
    )
    tables |= {"municipio": municipalities, "processo": cases}
    deleted_moves = [
        {"processo_id": "10", "area_usuario_destino_id": "0025", "excluido": 1}
    ]
    assert_values(
        run(
            "fires_and_cases_by_municipality",
            movimento_processo=deleted_moves,
            **tables,
        ),
        [("10", 2023, "Itá", 1, 0, 0, None), ("10", 2024, "Itá", 4, 1, 1, 4.0)],
    )
    assert_values(
        run("hotspots_before_case_opening", **tables),
        [("10", "10", 3, 4, opened_at), ("99", "99", 0, None, None)],
    )
