"""A keyed table with upserts whose cost is proportional to the size of the change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.operators.skew import salted_join
from emberdesk.sinks.table import Table


class KeyedTable:
    """A merge-on-read table: upserts append a revision, and reads return the latest per key.

    A key may have any number of rows. They are always replaced together.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = Table(spark, path)
        self._keys = list(keys)

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def _revision(self) -> int:
        return self._table.notes.get("revision", 0)

    def read(self) -> DataFrame:
        changelog_df = self._table.read()
        df = changelog_df.where(~F.col("_is_marker"))
        if self._revision > 0:
            latest_revisions_df = (
                changelog_df.where(F.col("_revision") > 0)
                .groupBy(*self._keys)
                .agg(F.max("_revision").alias("_latest"))
            )
            df = salted_join(df, latest_revisions_df, self._keys, "left")
            df = df.where(F.col("_revision") >= F.zeroifnull("_latest"))
        return df.select(*changelog_df.columns).drop("_revision", "_is_marker")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._table.replace(_with_revision(df, revision=0), revision=0, keys=self._keys)

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Replace the stored rows for each key in ``df``. Keys must not be null.

        Stored rows for the keys in ``cleared`` are deleted even if ``df`` has no replacements.
        The operation is idempotent.
        """
        if not self.exists:
            self.replace(df)
            return
        revision = self._revision + 1
        changes_df = _with_revision(df, revision)
        if cleared is not None:
            tombstones_df = _with_revision(
                cleared.select(*self._keys), revision, is_marker=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.append(changes_df, revision=revision)
        if self._table.is_worth_rewriting:
            self.replace(self.read())


def _with_revision(df: DataFrame, revision: int, is_marker: bool = False) -> DataFrame:
    return df.withColumns(
        {"_revision": F.lit(revision), "_is_marker": F.lit(is_marker)}
    )
