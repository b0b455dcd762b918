import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emberdesk.llm.queries import document_shards
from emberdesk.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import as_rows, get_executed_plan, read_table_rows


def shard_sizes(rows: list[dict]) -> dict[int, int]:
    """Assert that each shard's slots are contiguous from zero and return shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_balances_shard_sizes_and_colocates_duplicate_texts(spark, medium):
    assignments_df = document_shards(spark, medium)
    rows = as_rows(assignments_df)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(medium, "documents")
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shard_sizes(rows)
    max_doc_size = max(row["size"] for row in rows)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max_doc_size for size in sizes.values()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    assert not any(
        keyword in get_executed_plan(assignments_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_partitions_by_metadata_columns(spark):
    texts = [random_text(n, 5) for n in range(400)]
    langs = ["de", "fr"] * 200
    sources = ["news"] * 200 + ["wiki"] * 200
    docs_df = make_documents(spark, texts, langs=langs, sources=sources)
    rows = as_rows(assign_shards(docs_df, ["lang", "source"], target_bytes=3_500))
    group_counts = Counter(
        (row["shard"], langs[row["doc_id"]], sources[row["doc_id"]]) for row in rows
    )
    assert sorted(group_counts.values()) == [100] * 4
    assert set(shard_sizes(rows).values()) == {3_500}


def test_splits_oversized_duplicate_group_across_shards(spark, as_if_huge):
    texts = [random_text(n if n % 2 else "copy", 5) for n in range(600)]
    rows = as_rows(
        assign_shards(make_documents(spark, texts), ["source", "n_chars"], shards=3)
    )
    assert sorted(shard_sizes(rows).items()) == [(shard, 7_000) for shard in range(3)]


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs_df = make_documents(
        spark, texts, ids=ids, langs=[None] * len(texts)
    ).withColumns(
        {"weight": F.lit(float("nan")), "key": F.lit("x"), "shard": F.lit("x")}
    )
    assignments_df = assign_shards(docs_df, ["lang", "weight", "n_chars"], shards=2)
    sizes = shard_sizes(as_rows(assignments_df))
    assert sum(sizes.values()) == sum(len((text or "").encode()) + 1 for text in texts)

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    output_rows = as_rows(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in output_rows) == Counter(
        zip(ids, texts)
    )


def test_handles_empty_input_and_requires_shard_count_or_size(spark):
    assert assign_shards(make_documents(spark, []), ["source"], shards=2).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, []), ["source"])
