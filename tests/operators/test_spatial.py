"""Tests comparing spatiotemporal search and fuzzy matching with brute-force implementations."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from emberdesk.operators.fuzzy import edit_distance_join
from emberdesk.operators.nearest import nearest_points
from emberdesk.operators.neighbours import (
    SearchRange,
    count_neighbours,
    find_linked_labels,
)
from emberdesk.operators.polygons import points_in_polygons
from tests.brute_force import edit_distance
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, make_df, settings

REACH = SearchRange(radius=10, earliest=-6, latest=3)
POINT_SCHEMA = "id long, label string, x long, y long, t long"


@pytest.fixture(params=["plain", "as if huge"], autouse=True)
def either_way(spark, request):
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "as if huge" else {}):
        yield


def generate_points() -> list[tuple]:
    """Generate sparse background points, a dense cluster and points with identical coordinates."""
    rng = random.Random(3)
    coords = [[rng.randint(-60, 60) for _ in "xyt"] for _ in range(150)]
    coords += [[rng.randint(-9, 9) for _ in "xyt"] for _ in range(200)] + [
        [3, 4, 0]
    ] * 100
    ids = rng.sample(range(-500, 500), len(coords))
    return [
        (point_id, rng.choice("aabc"), *coord) for point_id, coord in zip(ids, coords)
    ]


def brute_force_neighbours(probe: tuple, points: list[tuple]) -> list[tuple]:
    """Return (squared distance, id, label) for differently labelled points in the probe's range."""
    _, probe_label, x, y, t = probe
    candidates = [
        ((p[2] - x) ** 2 + (p[3] - y) ** 2, *p[:2])
        for p in points
        if -6 <= p[4] - t <= 3
    ]
    return [c for c in candidates if c[0] <= 100 and c[2] != probe_label]


def test_neighbour_counts_match_brute_force(spark):
    points = generate_points()
    expected = [
        {
            "id": probe[0],
            "neighbours": len(neighbours),
            "labels": len({label for _, _, label in neighbours}),
            "nearest_id": min(neighbours)[1],
        }
        for probe in points
        if (neighbours := brute_force_neighbours(probe, points))
    ]
    labels_differ = F.col("label") != F.col("probe_label")
    assert_same_rows(
        count_neighbours(make_df(spark, points, POINT_SCHEMA), REACH, labels_differ),
        expected,
    )


def test_labels_are_linked_by_any_point_pair_in_range(spark):
    points = generate_points()
    probes = [(point_id, f"probe {point_id}", *coord) for point_id, _, *coord in points]
    expected = {
        (probe[1], neighbour[2])
        for probe in probes
        for neighbour in brute_force_neighbours(probe, points)
    }
    links_df = find_linked_labels(
        make_df(spark, probes, POINT_SCHEMA),
        make_df(spark, points, POINT_SCHEMA),
        REACH,
        allowed=F.lit(True),
    )
    assert sorted(map(tuple, links_df.collect())) == sorted(expected)


@pytest.mark.parametrize("count", [3, 450])
def test_nearest_points_handles_ties_and_distance_overflow(spark, count):
    low, high = -9_999_999_999, 9_999_999_999
    points = [(p[0], p[2], p[3]) for p in generate_points()[:count]] + [
        (900, high, low + 1)
    ]
    sites = [(0, 0), (3, 4), (55, -70), (low, high), (high, low)]
    expected = [
        {"site_x": x, "site_y": y, "position": rank, "id": point[0]}
        for x, y in sites
        for rank, point in enumerate(
            sorted(points, key=lambda p: ((p[1] - x) ** 2 + (p[2] - y) ** 2, p[0]))[:7],
            start=1,
        )
    ]
    nearest_df = nearest_points(
        make_df(spark, sites, "site_x long, site_y long"),
        make_df(spark, points, "id long, x long, y long"),
        k=7,
    )
    assert_same_rows(nearest_df.select(*expected[0]), expected)


def is_inside(x: int, y: int, vertices: list[tuple]) -> bool:
    """Test point-in-polygon by casting a ray north; the operator under test casts east."""
    crossings = 0
    for a, b in zip(vertices, vertices[1:] + vertices[:1]):
        (ax, ay), (bx, by) = sorted([a, b])
        if ax == bx == x and ay <= y <= by:
            return True
        if ax < bx and ax <= x <= bx:
            edge_y = ay + Fraction((x - ax) * (by - ay), bx - ax)
            if edge_y == y:
                return True
            crossings += edge_y > y and x < bx
    return crossings % 2 == 1


def test_points_in_polygons_handles_any_size_and_winding_order(spark):
    concave = [
        (-9, -9),
        (9, -9),
        (9, 8),
        (6, -4),
        (3, 8),
        (3, 0),
        (-3, 0),
        (-3, 8),
        (-9, 8),
    ]
    shapes = [
        concave,
        concave[::-1],
        [(0, 0), (1, 0), (0, 1)],
        [(-900, -600), (900, 600), (-5, 4000)],
    ]
    points = [(x, y) for x in range(-12, 13) for y in range(-12, 13)]
    polygons_df = make_df(
        spark, enumerate(shapes), "shape int, corners array<struct<x: long, y: long>>"
    )
    expected = [
        {"x": x, "y": y, "shape": shape_id}
        for x, y in points
        for shape_id, vertices in enumerate(shapes)
        if is_inside(x, y, vertices)
    ]
    assert_same_rows(
        points_in_polygons(make_df(spark, points, "x long, y long"), polygons_df),
        expected,
    )


def test_edit_distance_join_finds_all_matches_within_two_edits(spark):
    rng = random.Random(5)
    texts, names = (
        {"".join(rng.choices("ab🔥", k=rng.randint(0, 9))) for _ in range(150)}
        for _ in range(2)
    )
    expected = [
        {"text": text, "name": name, "distance": distance}
        for text in texts
        for name in names
        if (distance := edit_distance(text, name)) <= 2
    ]
    texts, names = make_df(spark, zip(texts), "text string"), make_df(
        spark, zip(names), "name string"
    )
    assert_same_rows(
        edit_distance_join(texts, "text", names, "name", max_edits=2), expected
    )
