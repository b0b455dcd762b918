import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberdesk.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from emberdesk.llm.queries import token_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import as_rows, assert_same_rows, make_df, read_table_rows


def tiktoken_encoder(name: str):
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def expected_ids():
    return tiktoken_encoder(DEFAULT_RANKS)


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.text() | st.text("ab 'stl\n\x1c\x851é."), max_size=6))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(codec, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    ids = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, actual_ids in zip(texts, ids) if actual_ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_merges_leftmost_pair_first_across_piece_lengths(name):
    codec = BytePairCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 255, 256, 257, 5_000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=", " ", "ab", "etaoinshr", "日本語", "0123456789")
        for length in lengths
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_encoder(name), texts)
    )


def test_token_digests_match_tiktoken_on_sample_data(spark, medium, expected_ids):
    expected = []
    for doc in read_table_rows(medium, "documents"):
        ids = expected_ids(doc["text"])
        digests = {
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        expected.append({"doc_id": doc["doc_id"], "n_tokens": len(ids), **digests})
    assert_same_rows(token_digests(spark, medium), expected)


def test_edge_case_and_duplicate_texts_round_trip(spark, codec, expected_ids):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"ids": F.lit("x"), "decoded": F.lit(1)}
    )
    rows = as_rows(decode_ids(encode_texts(docs_df, codec), codec))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row["text"] or ""
        assert (row["ids"], row["n_tokens"]) == (
            expected_ids(text),
            len(expected_ids(text)),
        )
        assert row["decoded"] == text.encode()


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = make_df(
        spark, zip([None, [], [64], [64, None], [-1], [10**6]]), "ids array<int>"
    )
    decoded = [row["decoded"] for row in as_rows(decode_ids(ids_df, codec))]
    assert decoded == [None, b"", b"a", None, None, None]


def test_handles_empty_input(spark, codec):
    assert encode_texts(make_documents(spark, []), codec).isEmpty()
