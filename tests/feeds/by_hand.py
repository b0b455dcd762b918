"""Sequential reference implementation of the feed load, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
import zlib
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from emberdesk.sinks.hotspot_table import KEY, LABEL_MAX_LENGTHS
from emberdesk.sources.feeds import FEED_COLUMNS, FEEDS
from tests.support import read_table_rows

HEADERS = {feed.name: feed.header for feed in FEEDS}
COUNT_COLUMNS = (
    "rows_read",
    "rows_in_state",
    "rows_invalid",
    "rows_offered",
    "rows_inserted",
)


def unpack(file: dict) -> tuple[str, str | None, bytes | None]:
    """Return the extraction status, archive member path and CSV bytes of a feed file."""
    if file["conteudo"] is None:
        return "absent", None, None
    if file["feed"] != "anual":
        return "extracted", None, file["conteudo"]
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["conteudo"]))
        for member in archive.namelist():
            if member.endswith(file["nome"].replace(".zip", ".csv")):
                return "extracted", member, archive.read(member)
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", None, None
    return "no_member", None, None


def parse_csv(content: bytes) -> tuple[str, list[str], list[list[str]]]:
    """Return the detected encoding, header and data records of a CSV."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    encoding = (
        "UTF-8" if content.decode(errors="ignore").encode() == content else "ISO-8859-1"
    )
    lines = [line for line in re.split("\r?\n", content.decode(encoding)) if line]
    header, *records = [next(csv.reader([line])) for line in lines] or [[]]
    return encoding, header, records


def raw_lines(file: dict) -> list[dict] | None:
    """Return each line's fields, or ``None`` if the file is unreadable or lacks a required column."""
    _, header, records = parse_csv(unpack(file)[2] or b"")
    required_columns = HEADERS[file["feed"]]
    if not set(required_columns) <= set(header):
        return None
    lines = [dict(zip(header, record)) for record in records]
    return [
        {
            target_col: (
                None
                if line.get(source_col) in ("", "NA", "NaN", "null")
                else line.get(source_col)
            )
            for target_col, source_col in zip(FEED_COLUMNS, required_columns)
        }
        for line in lines
    ]


def _parse_time(text: str | None) -> datetime | None:
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S"):
        try:
            timestamp = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        if timestamp.strftime(fmt) == text:
            return timestamp
    return None


def _parse_degrees(text: str) -> Decimal | None:
    if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text) and abs(Decimal(text)) < Decimal(
        "9999.9999995"
    ):
        return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return None


def is_complete(line: dict) -> bool:
    return None not in (line["lat"], line["lon"], _parse_time(line["data_hora_gmt"]))


def parse_detection(line: dict) -> dict | None:
    """Cast a complete line to the table schema, or return ``None`` if a value does not fit."""
    lat = _parse_degrees(line["lat"])
    lon = _parse_degrees(line["lon"])
    if None in (lat, lon) or any(
        len(line[name] or "") > max_len for name, max_len in LABEL_MAX_LENGTHS.items()
    ):
        return None
    return {
        "lat": lat,
        "lon": lon,
        "data": _parse_time(line["data_hora_gmt"]),
        **{name: line[name] for name in LABEL_MAX_LENGTHS},
        "x": float(line["lon"]),
        "y": float(line["lat"]),
    }


def key_of(row: dict) -> tuple:
    return tuple(row[column] for column in KEY)


def stored(source: str) -> dict[tuple, dict]:
    return {
        key_of(row): {**row, **(row["geom"] or {"x": None, "y": None})}
        for row in read_table_rows(source, "foco_calor")
    }


def load(files: list[dict], table: dict[tuple, dict]) -> list[dict]:
    """Insert detections with new keys into ``table`` and return one audit record per file."""
    audit = []
    precedence = list(HEADERS).index
    for file in sorted(
        files, key=lambda f: (precedence(f["feed"]), f["periodo"], f["arquivo_id"])
    ):
        lineage = {name: file[name] for name in ("arquivo_id", "feed", "periodo")}
        lines, count_before = raw_lines(file), len(table)
        state_lines = [line for line in lines or [] if line["estado"] == "BAHIA"]
        candidates = [
            parse_detection(line) for line in state_lines if is_complete(line)
        ]
        if lines is None:
            failure_statuses = {"absent": "absent", "extracted": "missing_columns"}
            status = failure_statuses.get(unpack(file)[0], "bad_archive")
        elif None in candidates:
            status = "rejected"
        else:
            status = "loaded"
            for row in candidates:
                table.setdefault(key_of(row), {**row, **lineage})
        counts = (
            len(lines or []),
            len(state_lines),
            len(state_lines) - len(candidates),
            len(candidates),
        )
        inserted_count = len(table) - count_before
        audit.append(
            {
                **lineage,
                "status": status,
                **dict(zip(COUNT_COLUMNS, (*counts, inserted_count))),
            }
        )
    return audit
