import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberdesk.llm.mixing import mix_sources, repeat_copies
from emberdesk.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, split_words
from tests.support import as_rows, assert_same_rows, make_df, read_table_rows


def redistribute_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining = total - sum(capped_targets.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, target in targets.items()
            if target > max_epochs * sizes[s]
        }
        if not newly_capped:
            return {**capped_targets, **targets}
        capped_targets |= newly_capped


def sum_by_source(rows: list[dict], column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, small):
    rows = as_rows(source_mix(spark, small))
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(small, "documents")}
    assert {r["doc_id"]: r["size"] for r in rows} == {
        i: len(split_words(t)) for i, t in texts.items()
    }

    sizes = sum_by_source(rows, "size")
    sampled_sizes = sum_by_source(rows, "taken")
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = redistribute_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in rows:
        source = row["source"]
        max_doc_size = max(other["size"] for other in rows if other["source"] == source)
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_size / 2
        assert row["taken"] in (0, row["size"], 2 * row["size"])


def test_sampling_rates_match_inclusion_probabilities(spark):
    rng = random.Random(0)
    rows = [(n, "web", rng.choice([10, 20, 40, 400])) for n in range(8_000)]
    docs_df = make_df(spark, rows, "doc_id bigint, source string, words bigint")
    options = {"volume": 1.5, "size": F.col("words")}
    mixed_rows = as_rows(mix_sources(docs_df, [1], **options))
    for size in (10, 20, 40, 400):
        same_size_rows = [row for row in mixed_rows if row["size"] == size]
        sampling_rate = sum(row["copies"] - 1 for row in same_size_rows) / len(
            same_size_rows
        )
        assert sampling_rate == pytest.approx(same_size_rows[0]["inclusion"], abs=0.03)
    assert len({row["inclusion"] for row in mixed_rows}) == 4
    assert_same_rows(mix_sources(docs_df.repartition(5), [1], **options), mixed_rows)


def test_redistributes_budget_when_inclusion_probability_is_capped(spark):
    sizes = [10] * 4_000 + [40] * 1_000 + [2_500] * 8 + [40_000]
    docs_df = make_df(spark, enumerate(sizes), "doc_id bigint, words bigint")
    docs_df = docs_df.withColumn("source", F.lit("web"))
    mixed_rows = as_rows(mix_sources(docs_df, [1], volume=0.75, size=F.col("words")))
    # Of the 105,000-word target, the nine long documents contribute 60,000 and the rest 40,000 * (p + 2p).
    expected = {10: 0.375, 40: 0.75, 2_500: 1, 40_000: 1}
    assert {row["size"]: row["inclusion"] for row in mixed_rows} == pytest.approx(
        expected
    )
    sampled_counts = Counter(row["size"] for row in mixed_rows if row["copies"])
    sampling_rates = {
        size: sampled_counts[size] / sizes.count(size) for size in expected
    }
    assert sampling_rates == pytest.approx(expected, abs=0.03)


def test_handles_edge_case_rows_and_sorts_null_source_last(spark, as_if_huge):
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c", "d e"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    sources = ["silent"] * 3 + ["B", "a", "a", "a", None, "B", "B", "B"]
    docs_df = make_documents(spark, texts, ids=ids, sources=sources)
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(("size", "key", "weight", "_source0"), F.lit("x"))
    )
    mixed_df = mix_sources(conflicting_df, (1, 1, 1, 5), volume=0.0001, max_epochs=2)
    rows = as_rows(mixed_df)
    assert sorted(row["size"] for row in rows) == sorted(
        len(split_words(text)) for text in texts
    )
    targets = {row["source"]: row["target"] for row in rows}
    assert targets["silent"] == 0
    assert targets[None] == pytest.approx(5 * targets["B"])
    assert {row["_source0"] for row in rows} == {"x"}


def test_named_weights_upsample_sources_to_max_epochs(spark):
    docs_df = make_documents(
        spark, ["a b", "c d", "e f", None], sources=["x", None, "unnamed", "x"]
    )
    repeated_df = repeat_copies(
        mix_sources(docs_df, {"x": 1, None: 9}, volume=50, max_epochs=3)
    )
    actual = sorted((row["doc_id"], row["epoch"]) for row in as_rows(repeated_df))
    assert actual == [(doc_id, epoch) for doc_id in (0, 1) for epoch in range(3)]


def test_handles_empty_input(spark):
    assert mix_sources(make_documents(spark, []), [1]).isEmpty()
