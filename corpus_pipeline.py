"""Pipeline that turns raw documents into a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input schema, regardless of column names. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.llm.bpe import BytePairCodec, encode_texts
from emberdesk.llm.language import fit_language_model, identify_languages
from emberdesk.llm.mixing import mix_sources, repeat_copies
from emberdesk.llm.near_duplicates import find_near_duplicates
from emberdesk.llm.quality import evaluate_quality_by_host, compute_text_metrics
from emberdesk.llm.queries import MIX_CONFIG, read_table
from emberdesk.session import build_session
from emberdesk.storage import stage

# Keep a document only if more than this fraction of its words is in a single language.
MIN_LANGUAGE_SHARE = 0.6


def _pack_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack the full row into a struct so operators cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("original"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty) or have blocked sources."""
    metrics_df = compute_text_metrics(
        _pack_original_row(docs, "doc_id", "source", "text")
    )
    return (
        evaluate_quality_by_host(metrics_df.drop("text"))
        .where("kept")
        .select("original.*")
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no dominant language.

    The language model is trained on the documents' own labels. If no document is labelled,
    languages cannot be identified, so only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_original_row(docs, "text"), model)
    return scored_df.where(F.col("score") > MIN_LANGUAGE_SHARE).select("original.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity on five-word shingles, keeping the lowest ID per group."""
    return find_near_duplicates(docs).survivors()


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting zero, one or two copies of each document."""
    mixed_df = mix_sources(
        _pack_original_row(docs, "doc_id", "source", "text"), **MIX_CONFIG
    )
    return repeat_copies(mixed_df).select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and flag whether the encoding round-trips."""
    docs = docs.select(
        "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")
    )
    is_lossless = F.col("decoded") == F.col("text").cast("binary")
    return encode_texts(docs, BytePairCodec.load(), decode=True).select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materialising to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage_fn) in enumerate(STAGES):
        docs = stage_fn(spark, stage(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
