"""A versioned Parquet table with atomic commits.

Spark's own overwrite deletes the old files before the new ones exist, and its append exposes
files one by one. Here every write goes to a new folder and is committed by a small manifest
that lists the folders in the new table version::

    <path>/data/_write=<unique name>/[<partition>=<value>/]*.parquet
    <path>/versions/<number>.json

An interrupted run therefore leaves the previous version intact, and readers never see a partial
write. Nothing is ever deleted; ``unused_folders`` lists candidates for cleanup.
"""

import json
from bisect import bisect
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberdesk.storage import Location, create_empty_df

_WRITE = "_write"

# Check for compaction every few appends. It is due when the appended data reaches this fraction
# of the base write's size, or there are so many appends that listing them would slow every read.
_APPENDS_PER_LOOK = 8
_REWRITE_SHARE = 0.5
_MOST_APPENDS = 1_024


class ConcurrentWriteError(RuntimeError):
    """Another run committed after this one opened the table. Rerun to pick up its changes."""


class Table:
    """A snapshot of the table as of opening, plus the changes committed through this instance.

    ``notes`` holds small metadata values committed atomically with the data, such as the last
    micro-batch that a stream has applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        """Open the table. If ``schema`` is given, a table with no commits reads as empty."""
        self.spark = spark
        self._root = Location(spark, str(path))
        self._partition_by = partition_by
        if version := self._latest_version():
            self._state = json.loads(self._listing(version).read_text())
        else:
            schema_json = schema and StructType.fromDDL(schema).jsonValue()
            self._state = {
                "version": 0,
                "schema": schema_json,
                "folders": [],
                "notes": {},
            }

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        return self._state["notes"]

    @property
    def folders(self) -> list[Location]:
        return [self._root / "data" / folder for folder in self._state["folders"]]

    @property
    def is_worth_rewriting(self) -> bool:
        """Whether enough has been appended to justify compacting the table."""
        base, *appends = self.folders
        if not appends or len(appends) % _APPENDS_PER_LOOK:
            return False
        min_bytes = base.size_bytes() * _REWRITE_SHARE
        return (
            len(appends) >= _MOST_APPENDS
            or sum(f.size_bytes() for f in appends) >= min_bytes
        )

    def read(self) -> DataFrame:
        if self._state["schema"] is None:
            raise FileNotFoundError(f"no table has been published at {self._root.path}")
        data_dir = self._root / "data"
        schema = StructType.fromJson(self._state["schema"])
        paths = [folder.path for folder in self.folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", data_dir.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``df`` and return the updated table."""
        return self._publish(df, [], notes)

    def append(self, df: DataFrame, **notes) -> DataFrame:
        """Append ``df`` and return the updated table."""
        return self._publish(df, self._state["folders"], notes)

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable, **notes
    ) -> DataFrame:
        """Overwrite the given partitions with ``df`` and return the updated table."""
        suffixes = tuple(f"/{self._partition_by}={value}" for value in partition_values)
        retained = [
            folder for folder in self._state["folders"] if not folder.endswith(suffixes)
        ]
        return self._publish(df, retained, notes)

    def note(self, **notes) -> None:
        """Commit metadata without changing the data."""
        self._commit(self._state["schema"], self._state["folders"], notes)

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by this version: superseded, aborted or in-progress writes."""
        data_dir = self._root / "data"
        referenced = {folder.split("/")[0] for folder in self._state["folders"]}
        return [
            (data_dir / name).path
            for name in data_dir.names()
            if name not in referenced
        ]

    def _listing(self, version: int) -> Location:
        return self._root / "versions" / f"{version}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""
        bound = 1
        while self._listing(bound).exists():
            bound *= 2
        versions = range(1, bound)
        return bisect(
            versions, False, lo=bound // 2, key=lambda n: not self._listing(n).exists()
        )

    def _publish(self, df: DataFrame, kept: list[str], notes: dict) -> DataFrame:
        if kept:
            expected = StructType.fromJson(self._state["schema"]).simpleString()
            if df.schema.simpleString() != expected:
                raise ValueError(
                    f"the table holds {expected}, not {df.schema.simpleString()}"
                )
        self._commit(df.schema.jsonValue(), kept + self._write(df), notes)
        return self.read()

    def _commit(self, schema: dict, folders: list[str], notes: dict) -> None:
        state = {
            "version": self.version + 1,
            "schema": schema,
            "folders": folders,
            "notes": {**self.notes, **notes},
        }
        try:
            self._listing(state["version"]).create_text(json.dumps(state))
        except FileExistsError as error:
            raise ConcurrentWriteError(self._root.path) from error
        self._state = state

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder and return its leaf folders, relative to ``data``."""
        name = f"{_WRITE}=w{uuid4().hex}"
        folder = self._root / "data" / name
        if self._partition_by is None:
            df.write.parquet(folder.path)
            return [name]
        df.write.partitionBy(self._partition_by).parquet(folder.path)
        prefix = f"{self._partition_by}="
        return [f"{name}/{part}" for part in folder.names() if part.startswith(prefix)]
