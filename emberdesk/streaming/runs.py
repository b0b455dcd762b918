"""Helpers for reading source tables as streams and running streaming queries."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberdesk.session import STATE_STORE_SETTINGS, defaults_applied
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables, conform_to_schema
from emberdesk.storage import scratch_scope

# Maximum bytes of new files per micro-batch. A batch always includes at least one file.
BATCH_BYTES = 16 * 1024**3

PROGRESS_FOLDER = "progress"


class TableStream(NamedTuple):
    """A table's streaming ``rows`` and their ``progress`` folder, relative to the target."""

    rows: DataFrame
    progress: str


def read_table_stream(
    tables: SourceTables, table_name: str, target: str, batch_bytes: int, *options: str
) -> TableStream:
    """Read a table's existing and newly added files as a stream.

    Overwriting the table instead of appending to it would re-ingest old rows. To detect this, a
    fingerprint of its oldest file is stored under ``target``, along with the ``options`` that the
    results depend on. If either changes, the stream restarts with a new checkpoint.
    """
    spark, (folders, stored_schema) = tables.spark, tables.stored(table_name)
    pattern = "{%s}" % ",".join(
        re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", f.name) for f in folders
    )
    glob_path = (folders[0].parent / pattern).path
    files_df = spark.read.format("binaryFile").load(glob_path)
    fingerprint = F.struct(F.unix_millis("modificationTime"), "path", "length")
    oldest_fingerprint = files_df.select(F.min(fingerprint).cast("string")).first()[0]
    starts_table = Table(spark, f"{target}/stream_starts")
    if starts_table.notes.get("origin") != [oldest_fingerprint, *options]:
        starts_table.note(origin=[oldest_fingerprint, *options])

    # Moved files keep their modification time, and by default Spark skips those over a week old.
    read_options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    stream_df = (
        spark.readStream.schema(stored_schema)
        .options(**read_options)
        .parquet(glob_path)
    )
    return TableStream(
        conform_to_schema(stream_df, table_name),
        f"{PROGRESS_FOLDER}-{starts_table.version}",
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    progress_path: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` per micro-batch, checkpointing under ``progress_path``.

    The last batch may be replayed after a restart.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", f"{progress_path}/checkpoint")


def merge_batch(
    table: KeyedTable,
    updates_df: DataFrame,
    batch_id: int,
    delete_keys_df: DataFrame | None = None,
) -> None:
    """Upsert a batch's results, or overwrite the table if this is the stream's first batch."""
    if batch_id:
        table.upsert(updates_df, delete_keys_df)
    else:
        table.replace(updates_df)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. State is kept on disk unless the session overrides it."""
    with defaults_applied(writer._spark, STATE_STORE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
