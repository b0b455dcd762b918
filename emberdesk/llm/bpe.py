"""Vectorized byte-level BPE with a fixed vocabulary, merging thousands of pieces at once.

A regex pre-tokenizes each text into pieces. The distinct pieces in a block of texts are bucketed
by length, and each bucket is padded into a matrix. At each step, every row merges its leftmost
lowest-rank pair; rows are then compacted and finished ones removed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from emberdesk.llm.columns import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    splitmix64_finalize,
    with_struct_fields,
)

# Pre-tokenization pattern used by the 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Sentinel rank for pairs that cannot be merged; also used as the padding token.
_NO_MERGE = np.iinfo(np.int32).max

# Merging a row of width w costs O(w^2), so longer pieces use a heap instead.
_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)


class MergeTable:
    """Open-addressing hash table mapping a token pair to the rank of its merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        size = 1 << (3 * len(merged)).bit_length()
        self._keys = np.full(size, -1)
        self._ranks = np.full(size, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % size

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, splitmix64_finalize(keys.view(np.uint64)).view(np.int64) & (
            len(self._keys) - 1
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            stored = self._keys[slots[probing]]
            probing = probing[(stored != keys[probing]) & (stored >= 0)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


class BytePairCodec:
    """BPE codec that uses ranks as token ids. Ranks are contiguous from 0 and cover every byte."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens = sorted(ranks, key=ranks.get)
        single_bytes = [bytes([value]) for value in range(256)]
        if sorted(ranks.values()) != list(range(len(ranks))) or set(single_bytes) - set(
            ranks
        ):
            raise ValueError(
                "the ranks must run from 0 without gaps and cover all 256 bytes"
            )
        self._pattern = pattern
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self._pairs = MergeTable(ranks)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        The file only needs to exist on the machine that submits the job.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = [
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, with no special-token handling. Nulls yield empty lists."""
        split = regex.compile(self._pattern).findall
        texts = texts.fill_null("").to_pylist()
        pieces, text_offsets = _dictionary_encode_pieces(map(split, texts))
        if masks := _build_unicode_masks(pieces.dictionary):
            pieces, text_offsets = _dictionary_encode_pieces(
                _split_by_piece_lengths(t, split(t.translate(masks))) for t in texts
            )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, lengths), b""), None
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        # Each piece's tokens overwrite its byte ids in place; unused positions become padding.
        ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]

        # A piece found in the vocabulary maps directly to its token, even if no merges produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[np.repeat(vocab_ids >= 0, lengths)] = _NO_MERGE
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_WIDTHS, lengths))
        for bucket, width in enumerate(_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            valid_mask = np.arange(width) < lengths[rows, None]
            indices = (starts[rows, None] + np.arange(width))[valid_mask]
            matrix = np.full(valid_mask.shape, _NO_MERGE, np.int32)
            matrix[valid_mask] = ids[indices]
            ids[indices] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            self._merge_long(ids[starts[row] : starts[row] + lengths[row]])

        is_token = ids != _NO_MERGE
        return to_list_array(
            ids[is_token],
            np.diff(lengths_to_offsets(is_token)[lengths_to_offsets(lengths)]),
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each padded row until no mergeable pair remains."""
        merged = np.full_like(ids, _NO_MERGE)
        active_rows = np.arange(len(ids))
        # Pad both sides so that every token has two neighbours.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_MERGE)
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ids)), pos]
            is_done = min_rank == _NO_MERGE
            merged[active_rows[is_done], : ids.shape[1] - 2] = ids[is_done, 1:-1]

            keep_mask = ~is_done[:, None] & (np.arange(ids.shape[1]) != pos[:, None])
            active_rows = active_rows[~is_done]
            pos = pos[~is_done]
            min_rank = min_rank[~is_done]
            rows = np.arange(len(active_rows))
            width = ids.shape[1] - 1
            ids = ids[keep_mask].reshape(len(rows), width)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 1)

            ids[rows, pos] = min_rank
            ranks[rows, pos - 1] = self._pairs.ranks(ids[rows, pos - 1], min_rank)
            ranks[rows, pos] = self._pairs.ranks(min_rank, ids[rows, pos + 1])
        return merged

    def _merge_long(self, piece: np.ndarray) -> None:
        """Apply BPE merges to one long piece in place, using a heap for O(n log n) time."""
        ids = np.pad(piece, 1, constant_values=_NO_MERGE)
        ranks = self._pairs.ranks(ids[:-1], ids[1:])
        pairs = np.flatnonzero(ranks != _NO_MERGE)
        size = len(ids)
        heap = np.sort(ranks[pairs].astype(np.int64) * size + pairs).tolist()
        ids, ranks = memoryview(ids), memoryview(ranks)
        prev_pos = memoryview(np.arange(size) - 1)
        next_pos = memoryview(np.arange(size) + 1)

        @cache
        def get_rank(left: int, right: int) -> int:
            return self._pairs.ranks(np.array([left]), np.array([right])).item()

        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed], ranks[removed] = rank, _NO_MERGE, _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for pair in (prev_pos[pos], pos):
                ranks[pair] = get_rank(ids[pair], ids[next_pos[pair]])
                if ranks[pair] != _NO_MERGE:
                    heapq.heappush(heap, ranks[pair] * size + pair)
        piece[:] = ids[1:-1]


def _dictionary_encode_pieces(
    texts: Iterable[list[str]],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pieces dictionary-encoded, along with each text's offset into them."""
    texts = list(texts)
    pieces = pa.array(list(chain.from_iterable(texts)), pa.binary())
    return pieces.dictionary_encode(), lengths_to_offsets([len(text) for text in texts])


def _build_unicode_masks(pieces: pa.BinaryArray) -> dict[int, str]:
    """Map each letter or digit that is newer than Arrow's Unicode tables to a noncharacter.

    ``regex`` adopts new Unicode versions earlier than Arrow and the common tokenizers, which
    split such characters off as symbols.
    """
    characters = "".join(set(b"".join(pieces.to_pylist()).decode()))
    alphanumerics = pa.array(regex.findall(r"[\p{L}\p{N}]", characters), pa.string())
    unknown = alphanumerics.filter(pc.invert(pc.utf8_is_printable(alphanumerics)))
    return dict.fromkeys(map(ord, unknown.to_pylist()), "\uffff")


def _split_by_piece_lengths(text: str, pieces: list[str]) -> list[str]:
    return [
        text[start:stop]
        for start, stop in pairwise(accumulate(map(len, pieces), initial=0))
    ]


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(4, pa.int32()))
    data = pa.py_buffer(ids.values.to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, *, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing ``ids`` and ``n_tokens``.

    With ``packed``, ids are stored as little-endian uint32 bytes instead of an array. With
    ``decode``, the same task also decodes them into the binary column ``decoded``. Null or empty
    text yields no ids. Rows are encoded independently, and empty input yields empty output.
    """

    def encode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        columns = {
            "ids": _pack_ids(ids) if packed else ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        return {**columns, "decoded": codec.decode(ids)} if decode else columns

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return with_struct_fields(
        docs, map_blocks("text", encode, schema + ", decoded binary" * decode)
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each ``ids`` array, adding or replacing the binary column ``decoded``.

    The result is null if the array is null or contains a null or unknown id.
    """
    decoded = map_blocks(
        "ids", lambda ids: {"decoded": codec.decode(ids)}, "decoded binary"
    )
    return with_struct_fields(df, decoded)
