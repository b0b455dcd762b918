"""Corpus CLI jobs that produce reports, documents or files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.llm import queries
from emberdesk.llm.archives import convert_arc_to_warc, list_archives
from emberdesk.llm.near_duplicates import Similarity, find_near_duplicates
from emberdesk.llm.sharding import assign_shards, write_shards


def convert_archives(
    spark: SparkSession, source: str, *, target: str, min_revisit_bytes: int = 1_000
) -> DataFrame:
    """Convert all ARC files under a directory to WARC and return the outcome for each file."""
    files = list_archives(spark, source)
    return convert_arc_to_warc(files, target, min_revisit_bytes=min_revisit_bytes)


def unique_documents(
    spark: SparkSession,
    source: str,
    *,
    percent: int = Similarity.percent,
    words: int = Similarity.words,
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group."""
    docs = queries.read_table(spark, source, "documents")
    return find_near_duplicates(docs, Similarity(percent, words)).survivors()


def export_shards(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    shard_bytes: int = 2**30,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Write documents to shards clustered by metadata and return per-shard row and byte counts."""
    docs = queries.read_table(spark, source, "documents")
    assigned_df = assign_shards(docs, dimensions, target_bytes=shard_bytes)
    write_shards(docs, assigned_df, target)
    return assigned_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size")
    )


JOBS = {
    job.__name__: job
    for job in (
        convert_archives,
        queries.url_verdicts,
        queries.document_quality,
        queries.document_languages,
        queries.near_duplicate_groups,
        unique_documents,
        queries.source_mix,
        queries.token_digests,
        queries.document_shards,
        export_shards,
        queries.nearest_embeddings,
        queries.dialogue_perspectives,
    )
}
