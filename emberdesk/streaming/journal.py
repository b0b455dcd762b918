"""Streaming state for results where late-arriving rows can affect any part of a key's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.operators.skew import broadcast_or_salted_join
from emberdesk.sinks.table import Table
from emberdesk.storage import checkpoint_with_metrics

_NUM_BUCKETS = 16_384


class Journal:
    """A Parquet table that records each micro-batch's entries by key.

    Spark's built-in keyed state would send all rows for a key to one task and store them as one
    value. A journal lets the affected keys be recomputed with regular DataFrame operations.

    Rows are hash-bucketed by ``vicinity``, a clustering expression that must depend only on the
    key. Files are sorted by bucket (``_shelf``), so predicate pushdown on a batch's buckets
    skips unrelated keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], vicinity: Column
    ):
        self._table = Table(spark, path)
        self._keys = list(keys)
        self._shelf = F.pmod(F.hash(vicinity), _NUM_BUCKETS)

    def add(self, entries_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch idempotently, skipping the write if it is a replay.

        Returns the batch's distinct keys and all entries for those keys, each with its ``batch_id``.
        """
        if self._table.notes.get("batch_id", -1) < batch_id:
            metadata_cols = {
                "batch_id": F.lit(batch_id).cast("long"),
                "_shelf": self._shelf,
            }
            bucketed_df = entries_df.withColumns(metadata_cols).sortWithinPartitions(
                "_shelf"
            )
            self._table.append(bucketed_df, batch_id=batch_id)
            if self._table.is_worth_rewriting:
                self._table.replace(
                    self._table.read().orderBy("_shelf", *entries_df.columns)
                )

        journal_df = self._table.read()
        batch_keys_df = (
            journal_df.where(F.col("batch_id") == batch_id)
            .select("_shelf", *self._keys)
            .distinct()
        )
        if batch_id == 0:
            return batch_keys_df.drop("_shelf"), journal_df.drop("_shelf")
        batch_keys_df, metrics = checkpoint_with_metrics(
            batch_keys_df, shelves=F.concat_ws(",", F.collect_set("_shelf"))
        )
        pruned_df = journal_df.where(f"_shelf IN ({metrics['shelves'] or -1})").drop(
            "_shelf"
        )
        keys_df = batch_keys_df.drop("_shelf")
        return keys_df, broadcast_or_salted_join(
            pruned_df, keys_df, metrics["rows"], self._keys, "left_semi"
        )
