"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character n-grams and lexicon entry. Learned transition
weights model language switches, and the forward-backward algorithm combines both into per-word
language probabilities (Lafferty, McCallum and Pereira, 2001). The model is trained on a
bounded sample; inference processes full texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberdesk.llm.columns import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    splitmix64_finalize,
    with_struct_fields,
)
from emberdesk.llm.groups import GroupStats

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_NUM_FEATURES = 2**16
_MAX_NGRAM_LENGTH = 4
_BOUNDARY_MARKER = "\n"

# Minimum number of occurrences in the sample for a word to be added to the lexicon.
_MIN_LEXICON_COUNT = 3

# Sequences are split into lanes of this many words for vectorized message passing.
_LANE_WORDS = 128

# Training texts concatenate spans of about _RUN_WORDS words to simulate language switches.
_RUN_WORDS = 16
_RUNS_PER_STEP = 256
_RUNS_PER_TEXT = 4
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class _TokenizedTexts:
    """The flattened words of a batch of texts, encoded as indices into ``vocabulary``."""

    vocabulary: pa.StringArray
    numbers: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        """Split texts on whitespace, strip non-letters, lowercase, and drop empty tokens."""
        token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        raw_tokens = token_lists.flatten().dictionary_encode()
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(raw_tokens.dictionary, r"\PL+", "")
        )
        encoded = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        word_ids = encoded.indices.fill_null(-1).to_numpy()[
            raw_tokens.indices.to_numpy()
        ]
        text_ids = pc.list_parent_indices(token_lists).to_numpy()
        return cls(encoded.dictionary, word_ids[word_ids >= 0], text_ids[word_ids >= 0])


def _compute_forward_messages(
    potentials: np.ndarray, is_first: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word, as an array of shape (labels, words).

    ``potentials`` has the same shape, and ``steps`` is the matrix of transition potentials.
    Words are split into lanes that are processed in parallel. Each lane starts from the previous
    lane's final message and is recomputed until convergence, so a text of any length is treated
    as a single chain.
    """
    num_labels, num_words = potentials.shape
    num_lanes = -(-num_words // _LANE_WORDS)
    padding = (0, num_lanes * _LANE_WORDS - num_words)
    potentials = np.pad(potentials, ((0, 0), padding), constant_values=1)
    potentials = (
        potentials.reshape(num_labels, num_lanes, _LANE_WORDS).transpose(2, 0, 1).copy()
    )
    is_first = np.pad(is_first, padding).reshape(num_lanes, _LANE_WORDS).T.copy()

    messages = np.zeros((_LANE_WORDS + 1, num_labels, num_lanes), potentials.dtype)
    initial_message = np.ones_like(messages[0])
    while True:
        message = initial_message
        for position in range(_LANE_WORDS):
            message = np.where(is_first[position], 1, message)
            if np.abs(message - messages[position]).max(initial=0) < 1e-6:
                return (
                    messages[:-1]
                    .transpose(1, 2, 0)
                    .reshape(num_labels, -1)[:, :num_words]
                )
            messages[position] = message
            message = steps.T @ (message * potentials[position])
            message /= message.sum(axis=0)
        messages[-1] = message
        initial_message = np.roll(message, 1, axis=1)


@dataclass
class LanguageModel:
    """CRF model parameters. Each word in ``lexicon`` has a feature encoding its language."""

    languages: Sequence[str]
    lexicon: pa.StringArray
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: Sequence[str], steps: int, seed: int
    ) -> LanguageModel:
        """Fit by maximum likelihood with AdaGrad on concatenated spans sampled from ``texts``."""
        languages, text_labels = np.unique(
            np.array(labels, object), return_inverse=True
        )
        words = _TokenizedTexts.of(texts)
        word_labels = text_labels[words.texts]
        model = cls(
            languages.tolist(),
            *_build_lexicon(words, word_labels, len(languages)),
            np.zeros((len(languages), _NUM_FEATURES), np.float32),
            np.zeros((len(languages), len(languages)), np.float32),
        )
        rng = np.random.default_rng(seed)
        parameters = model.weights, model.transitions
        squared_grad_sums = [np.ones_like(param) for param in parameters]
        for _ in range(steps if len(word_labels) else 0):
            sample_indices, is_first = _sample_word_spans(rng, len(word_labels))
            vocab_ids, word_ids = np.unique(
                words.numbers[sample_indices], return_inverse=True
            )
            batch = _TokenizedTexts(
                words.vocabulary.take(vocab_ids), word_ids, np.cumsum(is_first)
            )
            gradients = model.gradients(batch, word_labels[sample_indices])
            for param, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def _features(self, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature IDs. Boundary n-grams represent affixes."""
        padded_text = (
            _BOUNDARY_MARKER
            + (2 * _BOUNDARY_MARKER).join(vocabulary.to_pylist())
            + _BOUNDARY_MARKER
        )
        char_word_ids = np.repeat(
            np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)[
            : len(char_word_ids)
        ]

        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        matched_ids = np.flatnonzero(lexicon_indices >= 0)
        word_ids = [matched_ids]
        feature_ids = [self.lexicon_features[lexicon_indices[matched_ids]]]
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram_hashes = splitmix64_finalize(ngram_hashes[:-1] + code_points[offset:])
            is_within_word = (
                char_word_ids[: len(ngram_hashes)] == char_word_ids[offset:]
            )
            word_ids.append(char_word_ids[offset:][is_within_word])
            feature_ids.append(
                (ngram_hashes[is_within_word] % _NUM_FEATURES).astype(np.int64)
            )
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def _forward_backward(
        self, words: _TokenizedTexts, features: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return forward messages, emission potentials and backward messages per label and word."""
        word_ids, feature_ids = features
        scores = np.array(
            [
                np.bincount(word_ids, emission[feature_ids], len(words.vocabulary))
                for emission in self.weights
            ],
            np.float32,
        )
        emission = np.exp(scores - scores.max(axis=0)).take(words.numbers, axis=1)
        transition_matrix = np.exp(self.transitions - self.transitions.max())
        is_first = np.diff(words.texts, prepend=-1) != 0
        is_last = np.diff(words.texts, append=-1) != 0
        backward = _compute_forward_messages(
            emission[:, ::-1], is_last[::-1], transition_matrix.T
        )[:, ::-1]
        return (
            _compute_forward_messages(emission, is_first, transition_matrix),
            emission,
            backward,
        )

    def posteriors(self, words: _TokenizedTexts) -> np.ndarray:
        """Return each word's posterior language probabilities given its full text."""
        forward, emission, backward = self._forward_backward(
            words, self._features(words.vocabulary)
        )
        joint = forward * emission * backward
        return joint / joint.sum(axis=0)

    def gradients(
        self, words: _TokenizedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients (observed minus expected counts)."""
        word_ids, feature_ids = features = self._features(words.vocabulary)
        forward, emission, backward = self._forward_backward(words, features)
        joint = forward * emission * backward
        observed = (np.arange(len(self.languages))[:, None] == labels).astype(
            np.float32
        )
        residuals = [
            np.bincount(words.numbers, row)
            for row in observed - joint / joint.sum(axis=0)
        ]
        weight_grad = np.array(
            [
                np.bincount(feature_ids, row[word_ids], _NUM_FEATURES)
                for row in residuals
            ]
        )

        edge_starts = np.flatnonzero(np.diff(words.texts) == 0)
        transition_matrix = np.exp(self.transitions - self.transitions.max())
        left = (forward * emission)[:, edge_starts]
        right = (emission * backward)[:, edge_starts + 1]
        left /= (transition_matrix.T @ left * right).sum(axis=0)
        transition_grad = observed[:, edge_starts] @ observed[
            :, edge_starts + 1
        ].T - transition_matrix * (left @ right.T)
        return weight_grad, transition_grad

    def label(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Predict languages and return the columns added by ``identify_languages``."""
        words = _TokenizedTexts.of(texts if self.languages else texts[:0])
        posteriors = self.posteriors(words) if len(words.numbers) else np.empty((1, 0))
        word_counts = np.bincount(words.texts, minlength=len(texts))
        expected_counts = np.array(
            [np.bincount(words.texts, row, len(texts)) for row in posteriors]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED], pa.string())

        labels = posteriors.argmax(axis=0)
        span_starts = np.flatnonzero(
            np.diff(words.texts * len(lang_codes) + labels, prepend=-1)
        )
        spans = {
            "lang": lang_codes.take(labels[span_starts]),
            "first_word": span_starts
            - lengths_to_offsets(word_counts)[words.texts[span_starts]],
            "n_words": np.diff(span_starts, append=len(labels)),
        }
        return {
            "lang_pred": lang_codes.take(
                np.where(
                    word_counts, expected_counts.argmax(axis=0), len(lang_codes) - 1
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
            ),
            "spans": to_list_array(
                pa.record_batch(spans).to_struct_array(),
                np.bincount(words.texts[span_starts], minlength=len(texts)),
            ),
        }


def _build_lexicon(
    words: _TokenizedTexts, labels: np.ndarray, num_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Return frequent words that have a majority language, along with their feature IDs.

    Each feature encodes the majority language and whether the word also occurs in other languages.
    """
    pair_keys = words.numbers.astype(np.int64) * num_languages + labels
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    totals = np.bincount(words.numbers)[unique_keys // max(num_languages, 1)]
    in_lexicon = (totals >= _MIN_LEXICON_COUNT) & (2 * counts > totals)
    word_ids, majority_labels = np.divmod(
        unique_keys[in_lexicon], max(num_languages, 1)
    )
    return (
        words.vocabulary.take(word_ids),
        2 * majority_labels + (counts < totals)[in_lexicon],
    )


def _sample_word_spans(
    rng: np.random.Generator, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample spans of consecutive words. Return the word indices and a mask of text starts."""
    lengths = rng.geometric(1 / _RUN_WORDS, _RUNS_PER_STEP)
    offsets = lengths_to_offsets(lengths)
    shifts = rng.integers(words, size=_RUNS_PER_STEP) - offsets[:-1]
    is_first = np.zeros(offsets[-1], bool)
    is_first[offsets[:-1:_RUNS_PER_TEXT]] = True
    return (np.arange(offsets[-1]) + np.repeat(shifts, lengths)) % words, is_first


def fit_language_model(
    docs: DataFrame,
    *,
    sample_rows: int = 2_000,
    passage_chars: int = 3_000,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns of ``docs``.

    Samples at most ``sample_rows`` documents by a hash of ``doc_id``, with an equal quota per
    language. Each contributes a passage of at most ``passage_chars`` characters at a pseudorandom
    offset. Rows with a null language or no letters in the text are ignored. If no rows remain,
    the returned model has no languages.
    """
    labeled_df = docs.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")).select(
        "lang",
        "text",
        F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")).alias("draw"),
    )
    lang_stats = GroupStats.of(
        labeled_df.groupBy(F.col("lang").alias("key")).agg(F.count("*").alias("n_rows"))
    )
    if len(lang_stats) > min(_MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"{len(lang_stats)} languages are more than the model or sample can hold"
        )
    quota = sample_rows // max(len(lang_stats), 1)

    # Downsample to about twice the quota first to avoid sorting every text of a dominant language.
    is_sampled = F.pmod("draw", F.col("language.n_rows")) < 2 * quota + 32
    max_offset = F.greatest(F.length("text") - passage_chars, F.lit(0))
    start = F.pmod(F.xxhash64("draw"), max_offset + 1).cast("int") + 1
    lang_window = Window.partitionBy("lang").orderBy("draw", "text")
    sample = (
        lang_stats.attach(labeled_df, F.col("lang"), "language", F.col("draw"))
        .where(is_sampled)
        .select("lang", "draw", F.substring("text", start, passage_chars).alias("text"))
        .withColumn("turn", F.row_number().over(lang_window))
        .where(F.col("turn") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )
    return LanguageModel.fit(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), steps, seed
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word, using only the ``text`` column.

    Adds or replaces ``lang_pred`` (the language with the highest expected word count), ``score``
    (its expected fraction of the words) and ``spans`` (contiguous single-language spans, indexed
    from 0 over words that contain a letter). Null texts and texts without letters are labeled
    "und" with a score of 0, as are all texts if the model has no languages. An empty input
    returns an empty DataFrame.
    """
    output_schema = """lang_pred string, score double,
        spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"""
    return with_struct_fields(docs, map_blocks("text", model.label, output_schema))
