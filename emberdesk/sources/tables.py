"""Read source tables from a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberdesk.schemas import SCHEMAS
from emberdesk.session import MAX_BROADCAST_BYTES
from emberdesk.sinks.hotspot_table import HOTSPOT_TABLE_NAME, HotspotTable
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sinks.table import Table
from emberdesk.storage import Location

# This table's metadata holds the ``folder`` and ``tables`` of the case system's current snapshot.
CASE_SNAPSHOT = "case_snapshot"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the declared schema of source table ``name``."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the versioned table at ``path``, falling back to plain Parquet."""
    table = Table(spark, path)
    location = Location(spark, str(path))
    if not table.exists:
        return spark.read.parquet(location.path)
    if location.name == HOTSPOT_TABLE_NAME:
        return HotspotTable(spark, location.parent.path).read()
    if table.notes.get("keys"):
        return KeyedTable(spark, path, table.notes["keys"]).read()
    return table.read()


class SourceTables:
    """Reads the source tables in a folder with their declared schemas.

    A table is read from the case system snapshot if present there, then from a versioned table
    ``<name>`` maintained by a load or staging job, and otherwise from a ``<name>.parquet`` file or
    folder. Each table's file listing is cached so that all parts of a job read the same files.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self._folder = Location(spark, str(folder))
        self._substitutes = overrides
        self._opened = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stored(self, name: str) -> tuple[list[Location], StructType]:
        """Return a table's Parquet locations, which share a base folder, and its stored schema."""
        if versioned_table := self._kept_current(name):
            return versioned_table.folders, versioned_table.read().schema
        return [self._parquet(name)], self[name].schema

    def lookup(self, name: str) -> DataFrame:
        """Return a lookup table, with a broadcast hint if its Parquet files are small.

        Otherwise Spark picks the join strategy, and adaptive execution handles skewed join keys.
        """
        if name in self._substitutes or self._kept_current(name):
            return self[name]
        size = self._parquet(name).size_bytes()
        return (
            F.broadcast(self[name])
            if size <= MAX_BROADCAST_BYTES.of(self.spark)
            else self[name]
        )

    def replacing(self, **overrides: DataFrame) -> SourceTables:
        """Return a copy with the given tables overridden."""
        return SourceTables(
            self.spark, self._folder.path, **{**self._substitutes, **overrides}
        )

    @cached_property
    def _snapshot(self) -> dict:
        return Table(self.spark, (self._folder / CASE_SNAPSHOT).path).notes or {
            "tables": []
        }

    def _parquet(self, name: str) -> Location:
        if name in self._snapshot["tables"]:
            return (
                self._folder
                / CASE_SNAPSHOT
                / self._snapshot["folder"]
                / f"{name}.parquet"
            )
        return self._folder / f"{name}.parquet"

    def _kept_current(self, name: str) -> Table | None:
        table = Table(self.spark, (self._folder / name).path)
        return table if table.exists and name not in self._snapshot["tables"] else None

    def _open(self, name: str) -> DataFrame:
        if self._kept_current(name):
            return conform_to_schema(
                open_table(self.spark, (self._folder / name).path), name
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._parquet(name).path)
