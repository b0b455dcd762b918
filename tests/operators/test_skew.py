"""Tests that skewed keys are detected and split without changing results."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberdesk.operators import timeline
from emberdesk.operators.keys import assign_ids, dedupe_first
from emberdesk.operators.quantiles import histogram, mean, quantile
from emberdesk.operators.skew import SLICE_BOUNDARIES, find_skewed_keys, salted_join
from emberdesk.operators.timeline import Timeline
from emberdesk.session import MIN_HOT_KEY_ROWS
from tests.support import (
    as_rows,
    assert_same_rows,
    make_df,
    get_executed_plan,
    settings,
)


def make_skewed_df(spark, num_rows: int):
    """Build rows where a third have key 7, a fifth a null key, and times are often tied or null."""
    hashes = [F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(300)) for seed in range(3)]
    return spark.range(num_rows, numPartitions=4).select(
        "id",
        F.when(hashes[0] < 100, 7).when(hashes[0] >= 160, hashes[0]).alias("key"),
        F.when(hashes[1] > 60, hashes[1] % 9).alias("time"),
        F.when(hashes[2] > 200, hashes[2]).alias("value"),
    )


def test_small_tables_have_no_skewed_keys(spark):
    assert find_skewed_keys(make_skewed_df(spark, 3_000), ["key"]) is None


def test_skewed_keys_are_split_into_balanced_slices(spark):
    df = make_skewed_df(spark, 600_000)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, MIN_HOT_KEY_ROWS.setting: 5_000}
    ):
        assert {row["key"] for row in as_rows(find_skewed_keys(df, ["key"]))} == {
            7,
            None,
        }
        sliced_df = Timeline.of(df, ["key"], ["time", "id"])._sliced
    max_slice_rows = (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 600_000 / 16 / 2


def test_query_plan_stays_small_with_thousands_of_slices(spark, as_if_huge):
    df = make_skewed_df(spark, 30_000)
    with settings(spark, {"spark.sql.shuffle.partitions": 4_000}):
        boundaries = (
            find_skewed_keys(df, ["key"], ["id"])
            .where("key = 7")
            .first()[SLICE_BOUNDARIES]
        )
        sliced = Timeline.of(df, ["key"], ["id"])
    assert len(boundaries) > 2_000
    numbered_df = sliced.annotate(n=timeline.row_position()).rows
    assert get_executed_plan(numbered_df).count("CASE WHEN") < 200
    native_row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert (
        numbered_df.withColumn("plain", native_row_number).where("n != plain").isEmpty()
    )


def test_timeline_measures_match_native_window_functions(spark, as_if_huge):
    df = make_skewed_df(spark, 900)
    order_by = ["time", "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    following_window = window.rowsBetween(0, Window.unboundedFollowing)
    pairs = {
        "before": (timeline.previous("value"), F.lag("value").over(window)),
        "after": (timeline.following("value"), F.lead("value").over(window)),
        "sum": (timeline.running_sum("value"), F.sum("value").over(window)),
        "most": (timeline.running_max("value"), F.max("value").over(window)),
        "least": (
            timeline.running_min("value", backwards=True),
            F.min("value").over(following_window),
        ),
        "left": (
            timeline.row_position(backwards=True),
            F.count("*").over(following_window),
        ),
        "all": (
            timeline.group_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
    }
    measures, window_exprs = (dict(zip(pairs, exprs)) for exprs in zip(*pairs.values()))
    sliced_df = Timeline.of(df, ["key"], order_by).annotate(**measures).rows
    assert "_slice" in get_executed_plan(sliced_df)
    assert_same_rows(sliced_df, df.withColumns(window_exprs))


def test_lookup_reuses_timeline_shuffle(spark, as_if_huge):
    df = make_skewed_df(spark, 900)
    lookup_df = make_df(spark, zip([7, 200, None], "abc"), "key long, v string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        numbered = Timeline.of(df, ["key"], ["id"]).annotate(n=timeline.row_position())
        joined_df = numbered.look_up(lookup_df).rows
        shuffle_counts = [
            get_executed_plan(r).count("Exchange hashpartitioning")
            for r in (numbered.rows, joined_df)
        ]
    assert shuffle_counts[1] == shuffle_counts[0] + 1
    assert_same_rows(joined_df.drop("n"), df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    # Identical rows all get the same salt, which leaves the key's other salt buckets empty.
    left_df = make_skewed_df(spark, 600).select("key", F.isnull("value").alias("flag"))
    right_df = make_df(
        spark, zip([7, 7, 200, 1, None], "abcde"), "key long, name string"
    )
    salted_df = salted_join(left_df, right_df, ["key"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))


def test_quantiles_are_exact(spark, as_if_huge):
    df = make_skewed_df(spark, 2_000)
    actual = histogram(df, ["key"], "value").groupBy("key")
    actual = actual.agg(quantile("value", 50), quantile("value", 95), mean("value"))
    expected = []
    for key, values in (
        df.groupBy("key").agg(F.sort_array(F.collect_list("value"))).collect()
    ):
        summary = [None] * 3
        if values:
            quantiles = [
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in (50, 95)
            ]
            summary = [*quantiles, sum(values) / len(values)]
        expected.append(dict(zip(actual.columns, (key, *summary))))
    assert_same_rows(actual, expected)


def test_dedupe_first_preserves_nulls_in_first_row(spark):
    df = make_df(
        spark, [(1, 2, "late"), (1, 1, None), (None, 5, "x")], "k int, n int, v string"
    )
    deduped_rows = dedupe_first(df, ["k"], ["n"]).collect()
    assert set(map(tuple, deduped_rows)) == {(1, 1, None), (None, 5, "x")}


def test_ids_are_consecutive_across_partitions(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("n"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, count = assign_ids(df, ["n"], after=40)
    assert count == 500
    assert_same_rows(numbered_df, [{"id": n + 41, "n": n} for n in range(500)])
