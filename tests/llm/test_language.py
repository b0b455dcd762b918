"""These tests use two small synthetic languages."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberdesk.llm import language
from emberdesk.llm.language import LanguageModel, fit_language_model, identify_languages
from emberdesk.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import as_rows, read_table_rows

SYLLABLES = {
    "north": ["kra", "sto", "ng", "ør", "la"],
    "south": ["mi", "ño", "ue", "za", "la"],
}


def random_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    labels = [*SYLLABLES] * 10
    texts = pa.array(
        [
            f"la {random_language_text(lang, 100, seed)} la"
            for seed, lang in enumerate(labels)
        ]
    )
    return LanguageModel.fit(texts, labels, steps=30, seed=0)


def test_identifies_language_of_held_out_documents(spark, medium):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium, "documents")
    }
    rows = as_rows(document_languages(spark, medium))
    held_out = [row for row in rows if row["held_out"]]
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_forward_backward_matches_brute_force_marginals(monkeypatch):
    monkeypatch.setattr(language, "_LANE_WORDS", 2)
    rng = np.random.default_rng(0)
    emissions = rng.random((3, 8))
    transitions = rng.random((3, 3)) + 20 * np.identity(3)
    is_first = np.arange(8) % 7 == 0
    expected = np.zeros((3, 8))
    for labels in product(range(3), repeat=8):
        transition_weights = [
            transitions[labels[i - 1], labels[i]] for i in np.flatnonzero(~is_first)
        ]
        expected[labels, range(8)] += emissions[labels, range(8)].prod() * np.prod(
            transition_weights
        )

    backward = language._compute_forward_messages(
        emissions[:, ::-1], np.roll(is_first, -1)[::-1], transitions.T
    )[:, ::-1]
    joint = (
        language._compute_forward_messages(emissions, is_first, transitions)
        * emissions
        * backward
    )
    assert joint / joint.sum(axis=0) == pytest.approx(
        expected / expected.sum(axis=0), abs=1e-5
    )


def test_detects_language_switches_and_labels_ambiguous_words_by_context(model):
    north_text = f"{random_language_text('north', 200, 91)} la la {random_language_text('north', 98, 92)}"
    text = f"{north_text} 42 {random_language_text('south', 100, 93)}"
    prediction = pa.record_batch(model.label(pa.array([text]))).to_pylist()[0]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "north",
        pytest.approx(0.75, abs=0.01),
    )
    assert prediction["spans"] == [
        {"lang": "north", "first_word": 0, "n_words": 300},
        {"lang": "south", "first_word": 300, "n_words": 100},
    ]
    assert (
        model.transitions.diagonal().min()
        > np.fliplr(model.transitions).diagonal().max()
    )


def test_long_text_is_classified_without_truncation(model):
    text = f"{random_language_text('north', 20_000)} {random_language_text('south', 30_000)}"
    assert model.label(pa.array([text]))["lang_pred"].to_pylist() == ["south"]


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 !!!",
        random_language_text("north", 50),
        random_language_text("north", 50),
        random_language_text("south", 50),
    ]
    langs = ["ghost", *[None] * 8, "north", "north", "south"]
    docs_df = make_documents(spark, texts, ids=[*range(9), 9, 9, None], langs=langs)
    docs_df = docs_df.withColumns(
        {"score": F.lit("x"), "draw": F.lit("x"), "language": F.lit("x")}
    )
    model = fit_language_model(docs_df, steps=10)
    rows = as_rows(identify_languages(docs_df, model))
    assert (model.languages, len(rows)) == (["north", "south"], len(texts))
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter
        assert row["lang"] in (None, "ghost", row["lang_pred"])


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    prediction = identify_languages(make_documents(spark, ["words"]), model).first()
    assert (prediction["lang_pred"], prediction["score"], prediction["spans"]) == (
        "und",
        0,
        [],
    )
