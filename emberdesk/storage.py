"""Shared storage utilities: Hadoop file system paths, scratch space and lineage truncation.

All data is stored where every executor can access it, so it survives executor loss.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 16 * 1024 * 1024

_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0] + "/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, used to detect when this path is rewritten."""
        return (
            self.size_bytes(),
            self._files.getFileStatus(self._path).getModificationTime(),
        )

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, or raise ``FileExistsError`` if the target exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def create_folder(self, write_fn: Callable[[str], None]) -> None:
        """Create this folder atomically by renaming a temporary one written by ``write_fn``."""
        if self.exists():
            raise FileExistsError(self.path)
        with self.parent.temporary_child(".draft") as temp_folder:
            write_fn((temp_folder / "content").path)
            (temp_folder / "content").move_to(self)

    def _new_child(self, prefix: str) -> Location:
        child = self / f"{prefix}-{uuid4().hex}"
        child._files.mkdirs(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            child._files.delete(child._path, True)

    def application_child(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        child._files.deleteOnExit(child._path)
        return child


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the shared folder for intermediate data, and default the checkpoint dir to it."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="emberdesk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in shared storage, deleted when the scope or application exits."""
    if scope := _scratch_scope.get():
        return (scope / f"{label}-{uuid4().hex}").uri
    return (get_checkpoint_folder(spark).application_child("emberdesk") / label).uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch paths on exit, so long-running streams do not leak storage."""
    with get_checkpoint_folder(spark).temporary_child("emberdesk") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small string DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    values = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
    exploded_df = spark.range(1, numPartitions=1).select(F.explode(values).alias("row"))
    return exploded_df.select(
        *[F.col("row")[i].alias(name) for i, name in enumerate(columns)]
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to materialize them and truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _observe_metrics(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = {"rows": F.count(F.lit(1)), **aggregates}
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows``, collecting the row count (``rows``) and ``aggregates`` as metrics."""
    observed_df, observation = _observe_metrics(rows, aggregates)
    return checkpoint(observed_df), observation.get


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    # Small row groups bound writer and reader memory usage, regardless of row width.
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics. Iterative self-joins need these because size estimates multiply each iteration.
    """
    return _materialize_as_parquet(rows, new_scratch_path(rows.sparkSession, "stage"))


def stage_with_metrics(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows``, collecting the row count (``rows``), stored ``bytes`` and ``aggregates``."""
    folder = Location(rows.sparkSession, new_scratch_path(rows.sparkSession, "stage"))
    observed_df, observation = _observe_metrics(rows, aggregates)
    return _materialize_as_parquet(observed_df, folder.path), {
        **observation.get,
        "bytes": folder.size_bytes(),
    }
