"""Timestamped CSV snapshots exported to a folder for spreadsheet users."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from emberdesk.functions.times import clock_text
from emberdesk.storage import Location, create_empty_df

log = logging.getLogger(__name__)

# Semicolon-delimited, with quotes escaped by doubling. Whitespace and line breaks are preserved.
CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


def write_csv(df: DataFrame, target: Location) -> None:
    """Atomically write a new folder of CSV part files."""
    target.create_folder(df.write.options(**CSV_OPTIONS).csv)


@dataclass(frozen=True)
class SnapshotStore:
    """Manages the snapshots named ``<yyyyMMdd_HHmmss>_<title>.csv`` in a folder.

    A snapshot is a folder of CSV part files, each with a header. File names sort in row order.
    """

    folder: Location
    title: str

    def names(self) -> list[str]:
        suffix = f"_{self.title}.csv"
        return [name for name in self.folder.names() if name.endswith(suffix)]

    def export(self, df: DataFrame, run_at: datetime) -> str:
        """Write a snapshot atomically and return its name.

        An existing snapshot with that name must be from an earlier attempt at this run and is kept.
        """
        name = f"{run_at:%Y%m%d_%H%M%S}_{self.title}.csv"
        if (self.folder / name).exists():
            log.info("snapshot %s is already there", name)
            return name
        timestamp_cols = [
            f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)
        ]
        formatted_df = df.withColumns(
            {column: clock_text(df[column]) for column in timestamp_cols}
        )
        write_csv(formatted_df, self.folder / name)
        return name

    def retain(self, day: date, archive: str | None = None) -> list[str]:
        """Archive all snapshots except those from ``day``, and return the archived names.

        Snapshots are moved to ``archive``, which defaults to the sibling ``<folder>-retired``.
        Nothing is deleted, and files that are not snapshots with this title are left in place.
        """
        archive = Location(self.folder.spark, archive or f"{self.folder.uri}-retired")
        expired_names = [name for name in self.names() if name[:8] != f"{day:%Y%m%d}"]
        for name in expired_names:
            copy_count = sum(
                archived_name.startswith(name) for archived_name in archive.names()
            )
            (self.folder / name).move_to(
                archive / (f"{name}.{copy_count}" if copy_count else name)
            )
            log.info("retired snapshot %s", name)
        return expired_names

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read all snapshots as string ``columns``, preceded by a ``snapshot`` name column."""
        schema = StructType([StructField(column, StringType()) for column in columns])
        reader = self.folder.spark.read.schema(schema).options(**CSV_OPTIONS)
        df = create_empty_df(self.folder.spark, schema).select(
            F.lit("").alias("snapshot"), "*"
        )
        for name in self.names():
            snapshot_df = reader.csv((self.folder / name).path)
            df = df.unionByName(snapshot_df.withColumn("snapshot", F.lit(name)))
        return df
