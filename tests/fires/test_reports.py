"""Test the fire jobs whose expected results are hard to express in SQL."""

import unicodedata
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from emberdesk.plans.fires import municipalities, proximity
from tests.brute_force import find_components, edit_distance
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    settings,
    read_table_rows,
)


@pytest.fixture(params=["small", "odd"])
def source(spark, request):
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "odd" else {}):
        yield request.getfixturevalue(request.param)


def test_fire_events_are_connected_components_of_nearby_detections(spark, source):
    rows_by_id = {row["id"]: row for row in read_table_rows(source, "foco_calor")}
    edges = [
        (a["id"], b["id"])
        for a, b in combinations(rows_by_id.values(), 2)
        if abs(a["data"] - b["data"]) <= timedelta(hours=24)
        and (a["lat"] - b["lat"]) ** 2 + (a["lon"] - b["lon"]) ** 2 <= Decimal("0.0001")
    ]
    expected = []
    for component in find_components(rows_by_id, edges):
        timestamps, lats, lons, satellites = (
            {rows_by_id[row_id][column] for row_id in component}
            for column in ("data", "lat", "lon", "satelite")
        )
        expected.append(
            {
                "fire_id": min(component),
                "detections": len(component),
                "started_at": min(timestamps),
                "ended_at": max(timestamps),
                "south": min(lats),
                "north": max(lats),
                "west": min(lons),
                "east": max(lons),
                "satellites": len(satellites - {None}),
            }
        )
    assert_same_rows(proximity.fire_events(spark, source), expected)


def normalize_name(name: str) -> str:
    base_chars = [
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    ]
    return "".join(base_chars).upper().strip(" ")


def test_fuzzy_match_selects_closest_municipality_name(spark, source):
    lookup = [
        (normalize_name(row["municipio"]), row["municipio_id"], row["municipio"])
        for row in read_table_rows(source, "municipio")
        if row["uf_id"] == "BA" and row["municipio"] is not None
    ]
    name_counts = Counter(
        row["municipio"] for row in read_table_rows(source, "foco_calor")
    )
    del name_counts[None]
    expected = []
    for raw_name, count in name_counts.items():
        normalized = normalize_name(raw_name)
        candidates = [
            entry for entry in lookup if len(set(normalized) - set(entry[0])) <= 2
        ]
        matches = [
            (d, *entry[1:])
            for entry in candidates
            if (d := edit_distance(normalized, entry[0])) <= 2
        ]
        distance, code, name = min(matches, default=(None, None, None))
        best_match = {"municipio_id": code, "register_name": name, "distance": distance}
        expected.append({"municipio": raw_name, "detections": count, **best_match})
    assert_same_rows(
        municipalities.match_hotspot_municipalities(spark, source), expected
    )
