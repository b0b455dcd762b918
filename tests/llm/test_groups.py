import random

import pytest
from pyspark.sql import functions as F

from emberdesk.llm.groups import POSITION_RANGE, GroupStats, find_weighted_splits
from tests.support import as_rows, make_df, get_executed_plan

GOAL_SCHEMA = "key int, n_rows bigint, goal double"


def test_salts_skewed_keys_when_stats_cannot_be_broadcast(spark, as_if_huge):
    keys = ["hot"] * 300 + [None] * 100 + [f"k{n}" for n in range(50)]
    df = make_df(spark, enumerate(keys), "doc_id bigint, key string")
    stats = GroupStats.of(df.groupBy("key").agg(F.count("*").alias("n_rows")))
    joined_df = stats.attach(df, F.col("key"), "group", F.col("doc_id"))
    actual = {row["doc_id"]: row["group"]["n_rows"] for row in as_rows(joined_df)}
    assert joined_df.count() == len(keys)
    assert actual == {doc_id: keys.count(key) for doc_id, key in enumerate(keys)}
    assert "_salt" in get_executed_plan(joined_df)


@pytest.mark.parametrize("spacing", [1, POSITION_RANGE // 5_000])
def test_weighted_splits_minimize_error_from_target(spark, spacing):
    rng = random.Random(spacing)
    points = [
        (n % 4, n, rng.randrange(5_000) * spacing, rng.randrange(50))
        for n in range(4_000)
    ]
    targets = {0: 0.0, 1: 777.7, 2: 12_000.0, 3: 1e9}
    splits = find_weighted_splits(
        make_df(spark, points, "key int, doc_id int, place bigint, weight bigint"),
        make_df(
            spark,
            [(key, 1_000, target) for key, target in targets.items()],
            GOAL_SCHEMA,
        ),
        lambda group: F.col("place"),
    )
    for group in as_rows(splits.table):
        group_points = [
            (position, weight)
            for key, _, position, weight in points
            if key == group["key"]
        ]
        errors_by_split = {
            split: abs(
                sum(weight for position, weight in group_points if position < split)
                - group["goal"]
            )
            for split in {group["cut"], POSITION_RANGE, *dict(group_points)}
        }
        assert errors_by_split[group["cut"]] == min(errors_by_split.values())
