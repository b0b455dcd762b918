from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from emberdesk.llm.queries import read_table
from emberdesk.storage import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import as_rows, read_table_rows


def test_each_stage_transforms_rows_and_preserves_input_columns(spark, small):
    sample_docs = read_table_rows(small, "documents")
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(small, "labels")
        if label["quality"]
    }
    clean_docs_by_lang = {
        d["lang"]: d
        for d in sample_docs
        if d["doc_id"] in high_quality_ids and d["n_chars"] > 1_000
    }
    # Build synthetic rows from the sample: one text mixing all languages and a near-duplicate added twice.
    multilingual_text = " ".join(
        doc["text"][:600] for doc in clean_docs_by_lang.values()
    )
    near_duplicate = clean_docs_by_lang["en"]["text"] + " Appendix."
    ids = [1_000, 1_001, 1_001, None, *range(1_002, 1_001 + len(EDGE_CASE_TEXTS))]
    nulls = [None] * len(ids)
    synthetic_df = make_documents(
        spark,
        [multilingual_text, near_duplicate, near_duplicate, *EDGE_CASE_TEXTS],
        ids=ids,
        langs=nulls,
        sources=nulls,
    )
    conflicting_cols = ("original", "kept", "score", "size", "copies", "ids", "a.b")
    docs_df = read_table(spark, small, "documents").union(synthetic_df)
    docs_df = docs_df.withColumns({name: F.lit("mine") for name in conflicting_cols})

    input_cols = docs_df.columns
    id_counts_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_cols
        assert {row[name] for row in as_rows(docs_df) for name in conflicting_cols} == {
            "mine"
        }
        docs_df = stage(transform(spark, docs_df, small))
        id_counts_by_stage[name] = Counter(
            row["doc_id"] for row in as_rows(docs_df.select("doc_id"))
        )

    assert id_counts_by_stage["quality_rules"] & Counter(ids) == {1_000: 1, 1_001: 2}
    assert id_counts_by_stage["quality_rules"] - id_counts_by_stage["language_id"] == {
        1_000: 1
    }
    assert 1_001 not in id_counts_by_stage["near_dedup"] and set(
        id_counts_by_stage["near_dedup"].values()
    ) == {1}
    assert set(id_counts_by_stage["source_mix"]) < set(id_counts_by_stage["near_dedup"])
    assert set(id_counts_by_stage["source_mix"].values()) == {1, 2}
    assert id_counts_by_stage["bpe_tokens"] == id_counts_by_stage["source_mix"]
    assert docs_df.where(
        ~F.col("is_lossless") | (F.size("ids") != F.col("n_tokens"))
    ).isEmpty()


def test_language_filter_on_unlabeled_data_drops_only_texts_without_letters(spark):
    docs_df = make_documents(spark, ["words", "123", None], langs=[None] * 3)
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert [row["text"] for row in as_rows(filtered_df)] == ["words"]


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
