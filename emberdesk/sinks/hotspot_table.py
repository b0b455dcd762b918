"""The hotspot table: one row per location and time, with increasing IDs, clustered for lookups."""

from __future__ import annotations

import hashlib
import heapq
import json
import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, time
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.functions.geometry import BoundingBox
from emberdesk.functions.times import DAY, EPOCH, epoch_day, timestamp_literal
from emberdesk.operators.keys import assign_ids, dedupe_first, new_keys
from emberdesk.schemas import SCHEMAS
from emberdesk.sinks.table import Table
from emberdesk.storage import Location, checkpoint_with_metrics

log = logging.getLogger(__name__)

HOTSPOT_TABLE_NAME = "foco_calor"

# The key excludes the satellite: if two report the same location and time, the first row is kept.
KEY = ("lat", "lon", "data")

# Maximum length of each string column, in characters.
LABEL_MAX_LENGTHS = {
    "satelite": 30,
    "pais": 50,
    "estado": 50,
    "municipio": 100,
    "bioma": 50,
}

# Lineage columns identify each row's source file or line, when known.
_LINEAGE_COLUMNS = {"feed": "string", "arquivo_id": "bigint", "linha_id": "bigint"}

_SCHEMA = ", ".join(
    [SCHEMAS[HOTSPOT_TABLE_NAME], *map(" ".join, _LINEAGE_COLUMNS.items()), "year int"]
)

# Maximum number of date range predicates per scan.
_MAX_DATE_RANGES = 32


class HotspotTable:
    """The ``foco_calor`` table in a directory. Each load is committed atomically.

    Methods that take a ``batch`` deduplicate it by key, keeping the first row according to
    ``order_by``, and return the rows written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = Table(
            spark, f"{folder}/{HOTSPOT_TABLE_NAME}", partition_by="year", schema=_SCHEMA
        )

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def last_id(self) -> int:
        return self._table.notes.get("last_id", 0)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given ``years`` using partition pruning."""
        df = self._table.read()
        metadata = self._table.notes
        if metadata.get("inherited"):
            inherited_df = self._inherited(metadata["inherited"]).withColumn(
                "year", F.year("data")
            )
            current_df = inherited_df.where(
                ~F.col("year").isin(*metadata.get("replaced_years", []))
            )
            df = df.unionByName(current_df, allowMissingColumns=True)
        if years is not None:
            df = df.where(_year_filter(years))
        return df.drop("year")

    def lookup(
        self, start: datetime, end: datetime, satellite: str, bbox: BoundingBox
    ) -> DataFrame:
        """Return one satellite's detections within ``bbox`` and the interval ``[start, end)``."""
        in_time_range = (F.col("data") >= timestamp_literal(start)) & (
            F.col("data") < timestamp_literal(end)
        )
        df = self.read(range(start.year, end.year + 1))
        in_bbox = bbox.contains(F.col("lat"), F.col("lon"))
        return df.where(in_time_range & (F.col("satelite") == satellite) & in_bbox)

    def on_days(self, epoch_days: Collection[int]) -> DataFrame:
        """Scan only the date ranges covering ``epoch_days``. These may include some other days."""
        dates = [EPOCH + day * DAY for day in sorted(epoch_days)]
        in_date_ranges = F.lit(False)
        for first, last in _covering_date_ranges(dates):
            end = datetime.combine(last, time.max)
            in_date_ranges |= F.col("data").between(
                timestamp_literal(first), timestamp_literal(end)
            )
        return self.read({day.year for day in dates}).where(in_date_ranges)

    def mark(self, name: str) -> int:
        """Return the named high-water mark, recording the current ``last_id`` on first use."""
        if name not in self._table.notes:
            self._table.note(**{name: self.last_id})
        return self._table.notes[name]

    def inherit(self, source: str) -> None:
        """Initialize the table from any hotspots in ``source``, unless it already exists.

        A source table maintained by loads is copied. Plain Parquet files are referenced in place
        and must not change until ``compact`` has run.
        """
        if self.exists:
            return
        source_table, parquet_path = self._hotspots_in(source)
        if source_table.exists:
            self._table.replace(
                _apply_table_layout(source_table.read()), last_id=source_table.last_id
            )
        elif parquet_path.exists():
            self._table.note(
                inherited=parquet_path.uri,
                last_id=_max_id(self._inherited(parquet_path.uri)),
            )

    def mirror(self, source: str) -> None:
        """Replace the table with a clustered snapshot of the hotspots in ``source``.

        Does nothing if the table has been loaded directly or the snapshot is already up to date.
        """
        if self.exists and not self._table.notes.get("mirrors"):
            return
        source_table, parquet_path = self._hotspots_in(source)
        source_df = (
            source_table.read()
            if source_table.exists
            else self._inherited(parquet_path.uri)
        )
        files = sorted(source_df.inputFiles())
        stamp = parquet_path.stamp() if parquet_path.exists() else None
        fingerprint = hashlib.sha256(repr((files, stamp)).encode()).hexdigest()
        is_same_table = self.exists and files == sorted(self.read().inputFiles())
        if fingerprint != self._table.notes.get("mirrors") and not is_same_table:
            self._table.replace(
                _apply_table_layout(source_df),
                last_id=_max_id(source_df),
                mirrors=fingerprint,
            )

    def compact(self) -> None:
        """Rewrite all rows, including inherited ones, in clustering order for efficient lookups."""
        self._table.replace(_apply_table_layout(self.read()), inherited=None)

    def unused_folders(self) -> list[str]:
        return self._table.unused_folders()

    def rebuild(self, batch: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Overwrite the whole table. An empty batch leaves an existing table unchanged."""
        df_with_ids, count = _assign_ids(
            dedupe_first(_toggle_redundant_coordinates(batch), KEY, order_by), after=0
        )
        output_df = _toggle_redundant_coordinates(df_with_ids)
        if count or not self.exists:
            self._table.replace(output_df, last_id=count, inherited=None, mirrors=None)
        else:
            log.warning("nothing was loaded, so the old hotspot table stays")
        return output_df

    def insert_ignore(
        self, batch: DataFrame, order_by: Sequence[str], number_by: str | None = None
    ) -> DataFrame:
        """Append rows with new keys. Existing rows are never updated.

        Only the batch's dates are scanned. If the batch can be broadcast, existing keys are
        shuffled only when they also appear in the batch. New IDs are assigned in ``number_by``
        order, if given.
        """
        deduped_df, metrics = checkpoint_with_metrics(
            dedupe_first(batch, KEY, order_by),
            days=F.to_json(F.collect_set(epoch_day(F.col("data")))),
        )
        existing_df = self.on_days(json.loads(metrics["days"]))
        new_df = new_keys(deduped_df, existing_df, KEY, metrics["rows"])
        output_df, count = _assign_ids(new_df, self.last_id, number_by)
        if count:
            self._table.append(output_df, last_id=self.last_id + count, mirrors=None)
        return output_df

    def replace_year(
        self, year: int, batch: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite the ``year`` partition with the batch's rows for that year, if it has any."""
        year_df = dedupe_first(batch.where(F.year("data") == year), KEY, order_by)
        output_df, count = _assign_ids(year_df, self.last_id)
        if count:
            replaced_years = sorted(
                {year, *self._table.notes.get("replaced_years", [])}
            )
            self._table.replace_partitions(
                output_df,
                [year],
                last_id=self.last_id + count,
                replaced_years=replaced_years,
                mirrors=None,
            )
        return output_df

    def _hotspots_in(self, source: str) -> tuple[HotspotTable, Location]:
        parquet_path = Location(self._spark, f"{source}/{HOTSPOT_TABLE_NAME}.parquet")
        return HotspotTable(self._spark, source), parquet_path

    def _inherited(self, path: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[HOTSPOT_TABLE_NAME]).parquet(path)


def _max_id(df: DataFrame) -> int:
    return df.select(F.max("id")).first()[0] or 0


def _covering_date_ranges(dates: Sequence[date]) -> list[tuple[date, date]]:
    """Cover sorted dates with at most ``_MAX_DATE_RANGES`` ranges, split at the longest gaps."""
    if not dates:
        return []
    gaps = [
        (before, after) for before, after in pairwise(dates) if after - before > DAY
    ]
    longest_gaps = sorted(
        heapq.nlargest(_MAX_DATE_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [dates[0], *chain.from_iterable(longest_gaps), dates[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _year_filter(years: Collection[int]) -> Column:
    """Build a predicate that prunes partitions by year and inherited row groups by time range."""
    if not years:
        return F.lit(False)
    start = datetime.min.replace(year=min(years))
    end = datetime.max.replace(year=max(years))
    return F.col("year").isin(*years) & F.col("data").between(
        timestamp_literal(start), timestamp_literal(end)
    )


def _clustering_columns() -> list[Column | str]:
    """Return the table's sort order, which enables data skipping in place of indexes.

    Files are partitioned by year, and row groups are clustered by month, satellite and location.
    Rows are range-partitioned on this order, so a large year is split across tasks as needed.
    """
    return ["year", F.month("data"), "satelite", *KEY]


def _conform_to_schema(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, then the table's columns, filling missing lineage with nulls."""
    lineage_columns = [
        name if name in df.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in _LINEAGE_COLUMNS.items()
    ]
    return df.select(
        *leading_columns,
        *KEY,
        *LABEL_MAX_LENGTHS,
        "geom",
        *lineage_columns,
        F.year("data").alias("year"),
    )


def _toggle_redundant_coordinates(df: DataFrame) -> DataFrame:
    """Null out ``geom`` coordinates that match the key, and fill null ones from the key.

    A second call reverses the first. In between, shuffles carry only coordinates with more
    decimal places than the key, and zeros, whose sign the key does not preserve.
    """
    geom = F.col("geom")
    for axis, key_col in (("x", "lon"), ("y", "lat")):
        coord = F.col("geom")[axis]
        key_coord = F.nullifzero(F.col(key_col).cast("double"))
        geom = geom.withField(
            axis,
            F.when(coord.isNull(), key_coord).otherwise(F.nullif(coord, key_coord)),
        )
    return df.withColumn("geom", geom)


def _apply_table_layout(df: DataFrame) -> DataFrame:
    """Apply the table's schema and clustering order to rows that already have IDs."""
    return _conform_to_schema(df, "id").orderBy(*_clustering_columns())


def _assign_ids(
    df: DataFrame, after: int, number_by: str | None = None
) -> tuple[DataFrame, int]:
    """Assign IDs and return the rows in the table's schema and clustering order, with their count.

    IDs follow the clustering order unless ``number_by`` is given, which avoids a second sort.
    """
    df_with_ids, count = assign_ids(
        _conform_to_schema(df),
        [number_by] if number_by else _clustering_columns(),
        after,
    )
    sort = df_with_ids.orderBy if number_by else df_with_ids.sortWithinPartitions
    return sort(*_clustering_columns()), count
