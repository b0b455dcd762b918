import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberdesk.llm.quality import (
    fit_beta_prior,
    evaluate_quality_by_host,
    compute_text_metrics,
)
from emberdesk.llm.queries import document_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.support import (
    as_rows,
    assert_same_rows,
    select_columns,
    get_executed_plan,
    read_table_rows,
)


def expected_counts(doc_id: int, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_and_clean_documents_are_kept_on_sample_data(
    spark, medium
):
    rows = as_rows(document_quality(spark, medium))
    expected = [
        expected_counts(doc["doc_id"], doc["text"])
        for doc in read_table_rows(medium, "documents")
    ]
    assert_same_rows(select_columns(rows, expected[0]), expected)

    quality_labels = {
        label["doc_id"]: label["quality"] for label in read_table_rows(medium, "labels")
    }
    confusion_matrix = Counter(
        (quality_labels.get(r["doc_id"]), r["kept"])
        for r in rows
        if not r["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_metrics_match_reference_for_edge_cases_and_threshold_boundaries(spark):
    rng = random.Random(0)
    repeated_text = random_text("half", 13)
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices("ab \n\r", k=60)) for _ in range(100)],
        *[random_text("short", n_words) for n_words in (49, 50)],
        *[
            f"{repeated_text} {random_text('middle', n_words)} {repeated_text}"
            for n_words in (25, 26)
        ],
    ]
    conflicting_cols = {
        name: F.lit("x") for name in ("n_words", "kept", "key", "_words0", "_host0")
    }
    metrics_df = compute_text_metrics(
        make_documents(spark, texts).repartition(2).withColumns(conflicting_cols)
    )
    expected = [expected_counts(doc_id, text) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        select_columns(evaluate_quality_by_host(metrics_df), expected[0]), expected
    )
    assert [row["base_failed"] for row in expected[-4:]] == [True, False, True, False]
    assert not any(
        keyword in get_executed_plan(metrics_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_drops_low_quality_host_but_smooths_failure_rate_of_small_host(
    spark, as_if_huge
):
    host_counts = {f"site{n}": (36, 4) for n in range(20)}
    host_counts |= {"farm": (10, 90), "tiny": (1, 2), None: (1, 30)}
    sources = [
        host
        for host, (n_good, n_bad) in host_counts.items()
        for _ in range(n_good + n_bad)
    ]
    texts = [
        random_text(n, 60) if n < n_good else "junk"
        for n_good, n_bad in host_counts.values()
        for n in range(n_good + n_bad)
    ]
    docs_df = make_documents(
        spark, texts, ids=[None, 1, 1, *range(3, len(texts))], sources=sources
    )
    rows = as_rows(evaluate_quality_by_host(compute_text_metrics(docs_df)))
    kept_counts = Counter(row["source"] for row in rows if row["kept"])
    assert len(rows) == len(texts)
    assert kept_counts == {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "farm"
    }
    failure_rates = {row["source"]: row["host_failure_rate"] for row in rows}
    assert failure_rates[None] is None
    assert 0.1 < failure_rates["tiny"] < 0.5 < failure_rates["farm"] < 0.9


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = fit_beta_prior(rates.mean(), rates.var(ddof=1), (1 / sizes).mean())
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_handles_empty_input(spark):
    assert evaluate_quality_by_host(
        compute_text_metrics(make_documents(spark, []))
    ).isEmpty()
