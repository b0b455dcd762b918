"""Small synthetic corpora for the tests."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge cases: null, blank text, unusual whitespace, non-Latin scripts, and one very long line.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "A\x0bb\x0cc\r\nd\u00a0e\u2003f\x85g\x1ch\x00i",
    "İstanbul ÀÉ 𝔘𝔫𝔦 😀😀 日本語 e\u0301",
    "# * $ % & | < > <|endoftext|>",
    " ".join(f"w{i % 9_000}" for i in range(60_000)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


def make_documents(spark, texts, *, ids=None, langs=None, sources=None):
    """Create a DataFrame of documents with multiple partitions."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return make_df(spark, zip(*columns, strict=True), DOCUMENT_SCHEMA)
