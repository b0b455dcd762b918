"""Queries that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.llm.bpe import BytePairCodec, encode_texts
from emberdesk.llm.chat import rotate_perspectives
from emberdesk.llm.columns import word_count
from emberdesk.llm.language import fit_language_model, identify_languages
from emberdesk.llm.mixing import mix_sources
from emberdesk.llm.near_duplicates import Similarity, find_near_duplicates
from emberdesk.llm.quality import evaluate_quality_by_host, compute_text_metrics
from emberdesk.llm.sharding import assign_shards
from emberdesk.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    filter_urls,
    site_rules,
)
from emberdesk.llm.vector_search import VectorIndex
from emberdesk.storage import stage

# Assign weights 3, 1, 2 round-robin and sample 1.5x the corpus size, at most two epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}

SITE_RULES = site_rules(
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    docs = read_table(spark, source, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(doc_sizes, size=F.col("size"), **MIX_CONFIG).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, by language, source and length."""
    docs = read_table(spark, source, "documents")
    return assign_shards(docs, ["lang", "source", "n_chars"], shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the ``reason``.

    The longest site ``rule`` matching the raw URL takes precedence. If none matches, the canonical
    URL is checked against the site rules and then the blocklist.
    """
    pages = read_table(spark, source, "pages")
    raw_url_results = filter_urls(pages, SITE_RULES, canonical=False).select(
        "page_id",
        "url",
        F.when(F.isnotnull("rule"), F.struct("rule", "verdict")).alias("site"),
    )
    return filter_urls(raw_url_results, [*SITE_RULES, *BLOCKLIST_RULES]).select(
        *("page_id", "host", "path", "site.rule"),
        F.coalesce("site.verdict", "verdict").alias("verdict"),
        F.coalesce("site.rule", "rule").alias("reason"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 100 == 0), k=10
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, source, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text metrics and quality result, using its source as the host."""
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    return evaluate_quality_by_host(compute_text_metrics(docs).drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_failure_rate", "host_blocked"),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def dialogue_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with its training spans."""
    return rotate_perspectives(read_table(spark, source, "conversations"))


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    return encode_texts(docs, BytePairCodec.load(), packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% Jaccard similarity on 5-word shingles."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicates(docs, Similarity(percent=85)).report()
