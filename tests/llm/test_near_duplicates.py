import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberdesk.llm import near_duplicates
from emberdesk.llm.minhash import CirculantMinHash, shingle_sets
from emberdesk.llm.near_duplicates import Similarity, find_near_duplicates
from emberdesk.llm.queries import near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.support import as_rows, assert_same_rows, read_table_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_deduplicate(
    texts: dict[int, str | None], threshold_pct: int
) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(LOWER))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles[i]),
            "component_id": labels[i],
            "kept": labels[i] == i,
        }
        for i in texts
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice("xy")
    return " ".join(words)


def test_groups_match_brute_force_on_sample_data(spark, small):
    expected = brute_force_deduplicate(
        {d["doc_id"]: d["text"] for d in read_table_rows(small, "documents")}, 85
    )
    assert not all(row["kept"] for row in expected)
    assert_same_rows(near_duplicate_groups(spark, small), expected)


def test_groups_match_brute_force_for_skewed_buckets_chains_and_borderline_pairs(
    spark, as_if_huge
):
    rng = random.Random(0)
    chain_words = random_text("chain", 400).split()
    boundary_words = random_text("limit", 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            apply_random_edits(random_text("family", 120), rng.randint(1, 3), rng)
            for _ in range(200)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)],
        *[
            " ".join(words)
            for words in (boundary_words, boundary_words[:89], boundary_words[16:])
        ],
        *["ONE", "a b", "A  B", "b a", "É", "é", None, ""],
    ]
    rng.shuffle(texts)
    groups = find_near_duplicates(
        make_documents(spark, texts), Similarity(percent=85, tile_rows=20)
    )
    assert_same_rows(
        groups.report(), brute_force_deduplicate(dict(enumerate(texts)), 85)
    )


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile: pa.Table, percent: int) -> None:
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(near_duplicates, "link_tile", fail_if_called)
    texts = [f"{random_text('licence', 100)} {random_text(n, 20)}" for n in range(300)]
    assert (
        find_near_duplicates(make_documents(spark, texts))
        .report()
        .where("kept")
        .count()
        == 300
    )


def test_keeps_one_row_per_group_regardless_of_ids_and_column_conflicts(spark):
    text_a, text_b, text_c = (random_text(n, 100) for n in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, f"{text_a} more"),
        (5, text_b),
        (None, text_b),
        (None, text_c),
    ]
    ids, texts = zip(*rows, (1, None), (2, ""))
    conflicting_cols = {
        name: F.lit("x") for name in ("row", "node", "key", "kept", "_grouped0")
    }
    docs_df = make_documents(spark, texts, ids=ids).withColumns(conflicting_cols)
    deduplicated_df = find_near_duplicates(docs_df).survivors()
    actual = [(row["doc_id"], row["text"]) for row in as_rows(deduplicated_df)]
    expected = [(5, text_a), (5, text_b), (None, text_c), (1, None), (2, "")]
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_signatures_use_circulant_shifts_and_estimate_jaccard_similarity():
    words = random_text(0, 3_004).split()
    shingles = shingle_sets(pa.array([" ".join(words), " ".join(words[:1_804])]), 5)
    hasher = CirculantMinHash.tuned(0.6, band_rows=5, miss_rate=1e-6, seed=1)
    full_signature, prefix_signature = hasher.signatures(shingles)
    permutation = hasher.second[: len(hasher.first)]
    positions = hasher.first[shingles[0] % len(hasher.first)]
    assert [
        np.roll(permutation, -k)[positions].min() for k in range(20)
    ] == full_signature[:20].tolist()
    assert np.mean(full_signature == prefix_signature) == pytest.approx(0.6, abs=0.06)


def test_handles_empty_input(spark):
    groups = find_near_duplicates(make_documents(spark, []))
    assert groups.report().isEmpty() and groups.survivors().isEmpty()
