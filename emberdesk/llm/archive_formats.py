"""Streaming record readers and serializers for ARC (versions 1 and 2) and WARC 1.1 files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from emberdesk.sources.file_tasks import open_file

# Record header fields, keyed by ARC version.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: (
        *("URL", "IP-address", "Archive-date", "Content-type", "Result-code"),
        *("Checksum", "Location", "Offset", "Filename", "Archive-length"),
    ),
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_EPOCH = "19700101000000"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_READ_CHUNK_BYTES = 16 * 1024 * 1024


class CorruptArchiveError(Exception):
    """Raised when an archive's contents are corrupt. Storage failures raise ``OSError`` instead."""


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, transparently decompressing any gzip members."""
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 2**16)
        try:
            is_compressed = stream.peek(2).startswith(_GZIP_MAGIC)
            yield gzip.GzipFile(fileobj=stream, mode="rb") if is_compressed else stream
        except (gzip.BadGzipFile, zlib.error, EOFError) as error:
            raise CorruptArchiveError(f"bad compression: {error}") from error


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member so readers can seek to any record."""
    return zlib.compress(record, level=1, wbits=31)


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly ``declared_length`` bytes, in chunks because a corrupt length may be huge."""
    if not re.fullmatch("[0-9]{1,18}", declared_length):
        raise CorruptArchiveError(f"{declared_length[:40]!r} is no length")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record ends {remaining} bytes before its declared length"
        )
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Treat non-HTTP blocks as payload only."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def parse_int_header(headers: bytes, name: str | None) -> int | None:
    """Parse an HTTP header as a signed 64-bit integer, returning None if missing or invalid."""
    match = name and re.search(
        rb"(?im)^%b: *(-?\d{1,19})\s*$" % re.escape(name).encode(), headers
    )
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def escape_url(url: str | bytes | None) -> str:
    """Percent-encode a URL to printable ASCII without spaces, as required in header lines."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else "about:blank"


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record, with properties for the equivalent WARC fields."""

    archive: str
    number: int
    header: Mapping[str, str]
    head: bytes
    payload: bytes

    @property
    def url(self) -> str:
        return escape_url(self.header["URL"].encode("latin-1"))

    @property
    def warc_type(self) -> str:
        if self.header["URL"].startswith("filedesc:") and not self.head:
            return "warcinfo"
        return "response" if self.head else "resource"

    @property
    def warc_id(self) -> str:
        """Deterministic record ID, stable across conversions of this file and task retries."""
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.archive}#{self.number}').urn}>"
        )

    @property
    def warc_date(self) -> str:
        """Capture timestamp in ISO 8601 format.

        Legacy crawlers wrote dates of 8 to 17 digits. Invalid dates fall back to the Unix epoch.
        """
        digits = self.header["Archive-date"][:14]
        digits += _EPOCH[len(digits) :]
        try:
            return (
                datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}Z").isoformat()[:19]
                + "Z"
            )
        except ValueError:
            return "1970-01-01T00:00:00Z"

    def as_warc(self, original: Mapping[str, str] | None = None) -> bytes:
        """Serialize to WARC. If ``original`` is given, return a revisit record with no payload."""
        fields = {"WARC-Type": self.warc_type, "WARC-Record-ID": self.warc_id}
        fields["WARC-Date"] = self.warc_date
        if self.warc_type == "warcinfo":
            origin = " ".join(self.payload.decode("latin-1").split())
            metadata = (
                f"format: WARC File Format 1.1\r\ndescription: from ARC {origin}\r\n"
            )
            fields["Content-Type"] = "application/warc-fields"
            return _build_warc_record(fields, metadata.encode())

        fields["WARC-Target-URI"] = self.url
        if self.header["IP-address"] not in ("0", "0.0.0.0", "-"):
            fields["WARC-IP-Address"] = self.header["IP-address"]
        fields["WARC-Payload-Digest"] = format_sha1_digest(
            hashlib.sha1(self.payload).digest()
        )
        is_http = self.warc_type == "response"
        fields["Content-Type"] = (
            "application/http; msgtype=response"
            if is_http
            else self.header["Content-type"]
        )
        if original is None:
            return _build_warc_record(fields, self.head + self.payload)
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
        return _build_warc_record({**fields, **revisit_fields}, self.head)


def read_arc(stream: BinaryIO, archive_path: str) -> Iterator[ArcRecord]:
    """Yield all ARC records. Each ``filedesc`` record sets the version for subsequent headers."""
    version, record_index = None, 0
    while line := stream.readline():
        if not (line := line.strip()):
            continue
        block = _read_block(stream, line.rpartition(b" ")[2].decode("latin-1"))
        http_headers, payload = split_http(block)
        if line.startswith(b"filedesc:") and not http_headers:
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
        if version is None:
            raise CorruptArchiveError("no version block of ARC 1 or 2")
        # Split from the right because URLs from early crawls can contain spaces.
        field_names = ARC_FIELDS[version]
        values = [
            value.decode("latin-1") for value in line.rsplit(None, len(field_names) - 1)
        ]
        if len(values) != len(field_names):
            raise CorruptArchiveError(
                f"record {record_index} lacks header fields of version {version}"
            )
        yield ArcRecord(
            archive_path,
            record_index,
            dict(zip(field_names, values)),
            http_headers,
            payload,
        )
        record_index += 1


def build_arc_record(version: int, header: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an ARC record, writing a dash for missing header fields with no default."""
    header = {"IP-address": "0.0.0.0", **header, "Archive-length": len(block)}
    line = " ".join(str(header.get(name, "-")) for name in ARC_FIELDS[version])
    return b"%b\n%b\n" % (line.encode(), block)


def build_arc_version_block(
    version: int, filename: str, date: str, origin: str
) -> bytes:
    """Build the version block (``filedesc`` record) that starts an ARC file."""
    header = {
        "URL": f"filedesc://{filename}",
        "Archive-date": date,
        "Content-type": "text/plain",
    }
    metadata = f"{version} 0 {origin}\n{' '.join(ARC_FIELDS[version])}\n"
    v2_fields = {"Result-code": 200, "Offset": 0, "Filename": filename}
    return build_arc_record(version, {**header, **v2_fields}, metadata.encode())


def _build_warc_record(fields: Mapping[str, str], block: bytes) -> bytes:
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields (keyed by lowercase name) and content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with a WARC version")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _read_block(stream, fields.get("content-length", ""))
