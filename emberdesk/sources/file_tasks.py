"""Executor-side helpers that copy files, extract archives and split text blocks into lines.

This module is pickled by value with the tasks, so executors do not need the package installed.
"""

import codecs
import hashlib
import http.client
import io
import lzma
import posixpath
import queue
import re
import struct
import sys
import threading
import time
import urllib.request
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKSUM_MISMATCH = "the content does not match its checksum"

_CHUNK_BYTES = 1024 * 1024
_BATCH_BYTES = 16 * 1024 * 1024

# Exceptions that ``zipfile`` raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

ChunkConsumer = Callable[[bytes], object]

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class SourceError(Exception):
    """The source file is unreadable or invalid. Unlike storage errors, it won't fail the task."""


class StorageError(Exception):
    """Internal storage failed. Not an ``OSError``, which ``zipfile`` would treat as corruption."""


class _StoredFile(io.RawIOBase):
    """A file wrapper raising ``OSError`` on invalid seeks and ``StorageError`` on failed reads."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        size = remaining if size < 0 else min(size, remaining)
        try:
            self._file.seek(min(self._position, self._size))
            content = self._file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(content)
        return content


def _estimate_size(value: object) -> int:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        sum(map(_estimate_size, value))
        if isinstance(value, list)
        else sys.getsizeof(value)
    )


def _to_python_value(value: pa.Scalar) -> object:
    """Convert an Arrow scalar. Numeric lists become NumPy arrays to avoid per-element objects."""
    is_list = (
        isinstance(value, pa.ListScalar)
        and value.is_valid
        and not value.values.null_count
    )
    if is_list and value.values.type in (pa.int32(), pa.float64()):
        return value.values.to_numpy()
    return value.as_py()


def apply_to_rows(
    batches: Iterator[pa.RecordBatch],
    action: Callable[..., dict],
    arguments: Sequence[str],
    kept: Sequence[str],
    outcome: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Call ``action`` for each row and yield the results in size-limited batches."""
    for batch in batches:
        offset, results, buffered_bytes = 0, [], 0
        for i in range(batch.num_rows):
            results.append(
                action(*[_to_python_value(batch.column(name)[i]) for name in arguments])
            )
            buffered_bytes += _estimate_size(results[-1])
            if buffered_bytes >= _BATCH_BYTES or i == batch.num_rows - 1:
                inputs = batch.select(kept).slice(offset, len(results))
                outputs = pa.RecordBatch.from_pylist(results, outcome)
                yield pa.record_batch(
                    inputs.columns + outputs.columns, names=[*kept, *outcome.names]
                )
                offset, results, buffered_bytes = i + 1, [], 0


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to a filesystem and path."""
    remote_match = re.fullmatch(r"(?s)((?!file:)[\w+.-]+://[^/]*)(.*)", uri)
    if remote_match is None:
        return fs.LocalFileSystem(), re.sub(r"\Afile:(//)?", "", uri)
    root, path = remote_match.groups()
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", root)
        )
    filesystem, prefix = _filesystem_cache[root]
    return filesystem, prefix.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _iter_chunks(read: Callable[[int], bytes]) -> Iterator[bytes]:
    return iter(lambda: read(_CHUNK_BYTES), b"")


def _compute_size_and_checksum(chunks: Iterable[bytes], *takers: ChunkConsumer) -> dict:
    digest, size = hashlib.sha256(), 0
    for chunk in chunks:
        size += len(chunk)
        for consumer in (digest.update, *takers):
            consumer(chunk)
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def write_atomically(
    chunks: Iterable[bytes],
    target: str,
    sha256: str | None = None,
    *takers: ChunkConsumer,
) -> dict:
    """Write a file atomically, keeping any file already written by an earlier attempt.

    If the existing file does not match the expected ``sha256``, write the new one to a subfolder
    next to it. Each callback in ``takers`` receives the content as it is streamed.
    """
    filesystem, path = _resolve_uri(target)
    if filesystem.get_file_info(path).is_file:
        with open_file(target) as existing_file:
            stats = _compute_size_and_checksum(
                _iter_chunks(existing_file.read), *takers
            )
        if sha256 in (None, stats["sha256"]):
            return {"path": target, **stats}
        folder, name = posixpath.split(target)
        return write_atomically(
            chunks, f"{folder}/instead-of-{stats['sha256'][:12]}/{name}", sha256
        )
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    output = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with output:
            stats = _compute_size_and_checksum(chunks, output.write, *takers)
        if sha256 not in (None, stats["sha256"]):
            raise SourceError(CHECKSUM_MISMATCH)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
    return {"path": target, **stats}


def save(content: bytes | None, target: str, *takers: ChunkConsumer) -> dict:
    """Write the content of a binary column to ``target``."""
    if content is None:
        return {"error": "nothing was delivered"}
    return write_atomically(
        _iter_chunks(io.BytesIO(content).read), target, None, *takers
    )


def is_http_url(url: str) -> bool:
    return url.startswith(("http://", "https://"))


def _download(url: str, timeout_s: float) -> Iterator[bytes]:
    is_http = is_http_url(url)
    try:
        with (
            urllib.request.urlopen(url, timeout=timeout_s)
            if is_http
            else open_file(url)
        ) as source:
            yield from _iter_chunks(source.read1 if is_http else source.read)
            if is_http and source.length:
                raise EOFError(f"the connection closed {source.length} bytes early")
    except (
        OSError,
        EOFError,
        ValueError,
        pa.ArrowException,
        http.client.HTTPException,
    ) as error:
        raise SourceError(f"{type(error).__name__}: {error}") from error


def _iter_with_timeout(chunks: Iterator[bytes], timeout_s: float) -> Iterator[bytes]:
    """Yield chunks read on a background thread, so the timeout applies even if a read hangs."""
    deadline = time.monotonic() + timeout_s
    chunk_queue = queue.Queue(maxsize=2)

    def get_remaining_time() -> float:
        return max(deadline - time.monotonic(), 0)

    def enqueue_chunks() -> None:
        with suppress(queue.Full):
            try:
                for chunk in chunks:
                    chunk_queue.put(chunk, timeout=get_remaining_time())
                chunk_queue.put(None, timeout=get_remaining_time())
            except Exception as error:
                chunk_queue.put(error, timeout=get_remaining_time())

    threading.Thread(target=enqueue_chunks, daemon=True).start()
    with suppress(queue.Empty):
        while get_remaining_time():
            chunk = chunk_queue.get(timeout=get_remaining_time())
            if isinstance(chunk, Exception):
                raise chunk
            if chunk is None:
                return
            yield chunk
    raise SourceError(f"gave up after {timeout_s} s")


def fetch(
    url: str | None,
    target: str,
    timeout_s: float,
    sha256: str | None = None,
    *takers: ChunkConsumer,
) -> dict:
    """Download a file from an HTTP server or another filesystem to ``target``."""
    if not url:
        return {"error": "no address"}
    try:
        return write_atomically(
            _iter_with_timeout(_download(url, timeout_s), timeout_s),
            target,
            sha256,
            *takers,
        )
    except SourceError as error:
        return {"error": str(error)}


def _read_zip_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    try:
        with archive.open(member) as content:
            yield from _iter_chunks(content.read)
    except _ARCHIVE_ERRORS as error:
        raise SourceError(str(error)) from error


def extract(
    path: str | None, wanted: str | None, target: str, *takers: ChunkConsumer
) -> dict:
    """Extract the first ZIP member whose path ends with ``wanted`` to ``target``."""
    if path is None or wanted is None:
        return {"status": "absent"}
    with open_file(path) as source:
        try:
            archive = zipfile.ZipFile(_StoredFile(source))
        except _ARCHIVE_ERRORS as error:
            return {"status": "corrupt", "error": f"no readable archive: {error}"}
        member = next(
            (m for m in archive.infolist() if m.filename.endswith(wanted)), None
        )
        if member is None:
            return {"status": "no_member", "error": f"the archive holds no {wanted}"}
        try:
            result = write_atomically(
                _read_zip_member(archive, member), target, None, *takers
            )
        except SourceError as error:
            return {"status": "corrupt", "error": f"unreadable member: {error}"}
    return {"status": "extracted", "member": member.filename, **result}


def _lines(block: bytes, start: int) -> list[bytes]:
    """Split the block at byte offset ``start`` into non-blank lines, without line endings."""
    block = block.removeprefix(codecs.BOM_UTF8 if start == 0 else b"")
    return [
        line.removesuffix(b"\r") for line in block.split(b"\n") if line.strip(b" \t\r")
    ]


class _TextProfiler:
    """Splits streamed text into line-aligned blocks and collects the metadata to read them."""

    def __init__(self, block_bytes: int):
        self._block_bytes = block_bytes
        self._start = 0
        self._waiting = bytearray()
        self._found = {"blocks": [], "lines": 0, "first_line": None, "is_utf8": True}

    def take(self, chunk: bytes) -> None:
        self._waiting += chunk
        while length := self._waiting.find(b"\n", self._block_bytes - 1) + 1:
            self._close_block(length)

    def finish(self) -> dict:
        self._close_block(len(self._waiting))
        return self._found

    def _close_block(self, length: int) -> None:
        block = bytes(self._waiting[:length])
        profile = self._found
        if lines := _lines(block, self._start):
            profile["blocks"].append((self._start, length, profile["lines"]))
            profile["lines"] += len(lines)
            profile["first_line"] = profile["first_line"] or lines[0]
        try:
            block.decode("utf-8")
        except UnicodeDecodeError:
            profile["is_utf8"] = False
        del self._waiting[:length]
        self._start += length


def receive_text(
    source: bytes | str | None,
    target: str,
    member: str | None,
    member_target: str,
    timeout_s: float,
    block_bytes: int,
) -> dict:
    """Ingest a file from bytes or a URL, extract ``member`` if given, and profile the text."""
    profiler = _TextProfiler(block_bytes)
    consumers = [] if member else [profiler.take]
    if isinstance(source, str):
        result = fetch(source, target, timeout_s, None, *consumers)
    else:
        result = save(source, target, *consumers)
    if "error" in result:
        return {"problem": "absent", "error": result["error"]}
    if member:
        result = extract(result["path"], member, member_target, profiler.take)
    if "error" in result:
        return {"problem": "bad_archive", "error": result["error"]}
    return {"path": result["path"], **profiler.finish()}


def decode_block(path: str, start: int, length: int, encoding: str) -> dict:
    """Read a block and decode its non-blank lines into a single string."""
    with open_file(path) as file:
        return {
            "text": b"\n".join(_lines(file.read_at(length, start), start)).decode(
                encoding
            )
        }
