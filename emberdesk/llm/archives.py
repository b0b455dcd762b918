"""Convert legacy ARC web archives to WARC, deduplicating large payloads.

Tasks stream files one record at a time. Only digests and identifiers are shuffled, never
payloads. Files are written atomically, so tasks are safe to retry.
"""

import base64
import hashlib
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberdesk.llm.archive_formats import (
    CorruptArchiveError,
    gzip_member,
    parse_int_header,
    open_archive,
    read_arc,
    read_warc,
    split_http,
)
from emberdesk.llm.groups import GroupStats
from emberdesk.session import shuffle_partition_count
from emberdesk.sources.file_tasks import write_atomically
from emberdesk.storage import Location, stage

_BATCH_ROWS = 2_048

_RECORD_SCHEMA = """path string, record_id string, record_type string, url string, date string,
    capture_id bigint, payload_bytes bigint, payload_digest string"""


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of each file under ``folder`` matching the glob ``pattern``."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    reader = spark.read.format("binaryFile").options(**options)
    return reader.load(folder).select("path")


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(i, _BATCH_ROWS)
            for b in batches
            for i in range(0, len(b), _BATCH_ROWS)
        )
        results = iter(transform(row for chunk in chunks for row in chunk.to_pylist()))
        while batch := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def write_archive(members: Iterator[bytes], output_path: str) -> str:
    """Write an archive atomically and return its path.

    ``members`` is always fully consumed, even if an earlier attempt already wrote the file.
    """
    path = write_atomically(members, output_path)["path"]
    deque(members, maxlen=0)
    return path


def _repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by path for parallelism: the list is small, but files are costly to process."""
    return df.repartition(shuffle_partition_count(df.sparkSession), "path")


def _distinct_paths(files_df: DataFrame) -> DataFrame:
    return _repartition_by_path(files_df.select("path").dropna()).distinct()


def convert_arc_to_warc(
    files_df: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1_000,
    id_header: str | None = None,
) -> DataFrame:
    """Convert each ARC file in the ``path`` column to WARC in the new directory ``output_dir``.

    Version blocks become warcinfo records, HTTP captures become responses, and other captures
    become resources. Record IDs are derived from the file path and record index; dates, content
    types and SHA-1 digests come from the record itself.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one is
    stored and the rest become revisit records that reference it. The stored response is the one
    with the highest integer in the HTTP header ``id_header``, with ties broken by latest date and
    then highest record ID.

    Returns one row per file with ``source``, ``path``, ``records``, ``revisits`` and ``error``.
    A corrupt file is converted up to the first bad record and the cause is reported in ``error``;
    storage errors fail the job. Null paths, duplicate paths and other columns are ignored. Empty
    input produces empty output.
    """
    output_location = Location(files_df.sparkSession, output_dir)
    if output_location.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir, paths_df = output_location.uri, _distinct_paths(files_df)

    def index_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield from _index_file(row["path"], min_revisit_bytes, id_header)

    def convert_files(rows: Iterator[dict]) -> Iterator[dict]:
        for path, file_rows in groupby(rows, itemgetter("path")):
            yield _convert_file(
                path, filter(itemgetter("original"), file_rows), output_dir
            )

    responses_df = stage(
        map_rows(paths_df, index_files, f"{_RECORD_SCHEMA}, number bigint")
    )
    manifest_df = paths_df.unionByName(
        _find_revisits(responses_df), allowMissingColumns=True
    )
    sorted_df = _repartition_by_path(manifest_df).sortWithinPartitions("path", "number")
    summary_schema = (
        "source string, path string, records bigint, revisits bigint, error string"
    )
    return stage(map_rows(sorted_df, convert_files, summary_schema))


def _index_file(
    path: str, min_revisit_bytes: int, id_header: str | None
) -> Iterator[dict]:
    """Yield metadata for responses large enough to deduplicate, stopping at any corrupt record."""
    try:
        with open_archive(path) as stream:
            for record in read_arc(stream, path):
                if (
                    record.warc_type == "response"
                    and len(record.payload) >= min_revisit_bytes
                ):
                    yield {
                        "path": path,
                        "number": record.number,
                        "record_id": record.warc_id,
                        "url": record.url,
                        "date": record.warc_date,
                        "capture_id": parse_int_header(record.head, id_header),
                        "payload_bytes": len(record.payload),
                        "payload_digest": hashlib.sha1(record.payload).hexdigest(),
                    }
    except CorruptArchiveError:
        # The conversion pass stops at the same record and reports the error.
        return


def _find_revisits(responses_df: DataFrame) -> DataFrame:
    """Return ``path``, ``number`` and ``original`` for each response with a duplicate payload."""
    payload_key = F.struct("payload_digest", "payload_bytes")
    duplicate_stats = GroupStats.of(
        responses_df.groupBy(payload_key.alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct("capture_id", "date", "record_id", "url")).alias("original"),
        )
        .where(F.col("n_rows") > 1)
    )
    return (
        duplicate_stats.attach(responses_df, payload_key, "copies", F.col("record_id"))
        .where(F.col("record_id") != F.col("copies.original.record_id"))
        .select("path", "number", "copies.original")
    )


def _convert_file(path: str, revisits: Iterator[dict], output_dir: str) -> dict:
    summary = {"source": path, "records": 0, "revisits": 0}

    def generate_members() -> Iterator[bytes]:
        revisit = next(revisits, None)
        try:
            with open_archive(path) as stream:
                for record in read_arc(stream, path):
                    original = None
                    if revisit and revisit["number"] == record.number:
                        original, revisit = revisit["original"], next(revisits, None)
                    yield gzip_member(record.as_warc(original))
                    summary["records"] += 1
                    summary["revisits"] += original is not None
        except CorruptArchiveError as error:
            summary["error"] = str(error)

    stem = re.sub(r"(\.arc)?(\.gz)?\Z", "", posixpath.basename(path))[:100]
    filename = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
    output_path = write_archive(generate_members(), f"{output_dir}/{filename}")
    return {**summary, "path": output_path}


def read_warc_records(
    files_df: DataFrame, *, id_header: str | None = None
) -> DataFrame:
    """Return one row per response, resource or revisit in the WARC files listed in ``path``.

    Output columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``capture_id``
    (the integer in the HTTP header ``id_header``), ``payload_bytes``, ``payload_digest`` (hex
    SHA-1) and ``refers_to``. For revisits, ``payload_bytes`` and ``refers_to`` hold the payload
    size and capture ID of the referenced response; both are null if it is not in the input files.
    A corrupt file or a payload digest mismatch fails the job.
    """

    def read_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield from _read_warc_rows(row["path"], id_header)

    records_df = stage(
        map_rows(
            _distinct_paths(files_df),
            read_files,
            f"{_RECORD_SCHEMA}, original_id string",
        )
    )
    stored_df = records_df.where(F.isnull("original_id"))
    revisits_df = records_df.where(F.isnotnull("original_id"))
    counts_df = revisits_df.groupBy(F.col("original_id").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    responses_df = stored_df.groupBy(F.col("record_id").alias("key")).agg(
        F.max("capture_id").alias("capture_id"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved_df = (
        GroupStats.of(counts_df.join(responses_df, "key", "left"))
        .attach(revisits_df, F.col("original_id"), "original", F.col("record_id"))
        .withColumn("payload_bytes", F.col("original.payload_bytes"))
        .select(*records_df.columns, F.col("original.capture_id").alias("refers_to"))
    )
    return stored_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "original_id"
    )


def _read_warc_rows(path: str, id_header: str | None) -> Iterator[dict]:
    with open_archive(path) as stream:
        for fields, block in read_warc(stream):
            record_type = fields.get("warc-type")
            if record_type not in ("response", "resource", "revisit"):
                continue
            http_headers, payload = (
                (b"", block) if record_type == "resource" else split_http(block)
            )
            match = re.fullmatch(
                "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
            )
            declared_digest = match and base64.b32decode(match[1]).hex()
            digest = (
                declared_digest
                if record_type == "revisit"
                else hashlib.sha1(payload).hexdigest()
            )
            if declared_digest not in (None, digest):
                raise CorruptArchiveError(
                    f"a payload in {path} does not match its digest"
                )
            yield {
                "path": path,
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "capture_id": parse_int_header(http_headers, id_header),
                "payload_bytes": None if record_type == "revisit" else len(payload),
                "payload_digest": digest,
                "original_id": (
                    fields.get("warc-refers-to") if record_type == "revisit" else None
                ),
            }
