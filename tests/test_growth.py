"""Task counts scale with input size. All movements, pages and scenes are synthetic."""

from datetime import date, datetime, timedelta
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.components import connected_components
from emberdesk.plans.cases.history import case_status_intervals
from emberdesk.plans.gazette.search import search_gazette_acts
from emberdesk.plans.imagery import burns
from emberdesk.plans.imagery.layers import publish_imagery_layers
from emberdesk.sources.tables import open_table
from tests.support import (
    assert_values,
    make_df,
    get_executed_plan,
    settings,
    values,
    write_tables,
)
from tests.test_gazette import TUESDAY, make_deliveries, make_edition
from tests.test_imagery import BURNT, CLOUD, GREEN, make_scene, make_tiff


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark, {"spark.emberdesk.maxTaskRows": 500, "spark.emberdesk.minHeavyRows": 200}
    ):
        yield


def max_rows_per_task(written_df: DataFrame) -> int:
    return (
        written_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )


def test_word_indexing_and_scoring_scale_across_tasks(spark, tmp_path):
    short_acts = [
        f"AVISO Nº {number}/2025\nde w{number}\n?!" for number in range(1_000)
    ]
    long_act = ["DECRETO Nº 1/2025", *[f"de w{number}" for number in range(2_500)]]
    pages = make_deliveries((1, 1, "\n".join(short_acts + long_act)))
    source = write_tables(
        tmp_path, diario_edicao=[make_edition(1, TUESDAY, 1)], diario_pagina=pages
    )
    searches = make_df(
        spark, [(code, "de") for code in "abcde"], "codigo string, nome string"
    )
    results = search_gazette_acts(
        spark, source, searches=searches, top=1, target=source
    )

    index = open_table(spark, f"{source}/words")
    assert max_rows_per_task(index) <= 1_000
    assert values(index.where("word = 'de' AND act_no >= 1000")) == [
        ("de", 1, 1_000, 1, 2),
        ("de", 1, 1_001, 2_500, 5_000),
    ]
    # The 5,005 matches are aggregated within the 11 tasks that produce them.
    assert ", 11), REPARTITION_BY_NUM" in get_executed_plan(results)
    assert get_executed_plan(results).count("Exchange hashpartitioning") == 2
    assert values(results.select("codigo", "act_no")) == [
        (code, 1_001) for code in "abcde"
    ]


def test_tile_generation_scales_across_tasks(spark, tmp_path):
    near_infrared = np.random.default_rng(0).integers(100, 900, size=(4, 20, 20))
    images = [
        [
            [(100, value, 100, 4) if value > 400 else CLOUD for value in row]
            for row in band
        ]
        for band in near_infrared
    ]
    scenes = [
        make_scene(
            n,
            f"2024-07-{n:02}T00:00:00Z",
            make_tiff(image, left=2_048 * region - 11, top=5),
        )
        for n, (region, image) in enumerate(product(range(7), images), 1)
    ]
    source = write_tables(tmp_path, cena=scenes)
    tiles = publish_imagery_layers(spark, source, target=source)
    assert max_rows_per_task(open_table(spark, f"{source}/tiles")) < 7 * 16 / 3
    assert max_rows_per_task(open_table(spark, f"{source}/pixels")) <= 4

    ndvi = np.ma.masked_where(
        near_infrared <= 400, (near_infrared - 100) / (near_infrared + 100)
    )
    tile_pixels = {}
    for (row, column), median in np.ma.ndenumerate(np.ma.median(ndvi, axis=0)):
        for region, level in product(range(7), range(4)):
            x = (2_048 * region - 11 + column) >> level
            y = (4 - row) >> level
            tile_pixels.setdefault((level, x >> 8, y >> 8), {}).setdefault(
                (x, y), []
            ).append(median)
    means = sorted(
        (tile, [*map(np.mean, pixels.values())]) for tile, pixels in tile_pixels.items()
    )
    assert_values(
        tiles,
        [("2024-Q3", *tile, len(m), np.mean(m), min(m), max(m)) for tile, m in means],
    )


def test_large_burn_scars_produce_few_graph_edges(spark, tmp_path, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges: DataFrame) -> DataFrame:
        edge_counts.append(edges.where("node != other").distinct().count())
        return connected_components(edges)

    monkeypatch.setattr(burns, "connected_components", connected_components_spy)
    y, x = np.mgrid[29:-31:-1, -30:530]
    # A square spanning four blocks, both diagonals through block corners, and two opposite block borders.
    is_burnt = (abs(x) < 20) & (abs(y) < 20) | (x - 256 == y) | (x - 512 == -y - 1)
    is_burnt |= np.isin(x, [0, 255]) & np.isin(y, [25, 26])
    images = [np.where(is_burnt[..., None], pixel, GREEN) for pixel in (GREEN, BURNT)]
    scenes = [
        make_scene(n, f"2024-01-0{n}T00:00:00Z", make_tiff(images[n - 1], -30, 30))
        for n in (1, 2)
    ]
    scars = burns.map_burn_scars(spark, write_tables(tmp_path, cena=scenes))
    expected = [
        (-19, -19, 39 * 39),
        (0, 25, 2),
        (226, -30, 60),
        (255, 25, 2),
        (529, -18, 48),
    ]
    assert values(scars) == [
        (date(2024, 1, 2), *scar, 500, date(2024, 1, 1), 0) for scar in expected
    ]
    assert sum(edge_counts) < 20


def test_status_intervals_scale_across_tasks(spark, tmp_path):
    def make_move(n: int) -> dict:
        case_id = "standing" if n % 2 else str(n // 20)
        time = datetime(2024, 1, 1) + timedelta(n)
        return dict(
            move_id=n,
            processo_id=case_id,
            data_hora=time,
            status_processo_id=str(n // 3),
        )

    moves = [{**make_move(n), "excluido": 0} for n in range(10_000)]
    intervals = case_status_intervals(
        spark, write_tables(tmp_path, movimento_processo=moves)
    )
    assert max_rows_per_task(intervals) <= 1_000
    run_lengths = [
        len([*run])
        for _, run in groupby(move["status_processo_id"] for move in moves[1::2])
    ]
    hot_key_intervals = intervals.where("processo_id = 'standing'").select(
        "version", "moves"
    )
    assert values(hot_key_intervals) == list(enumerate(run_lengths, 1))
