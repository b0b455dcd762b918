"""All captures here are synthetic, and some files are intentionally corrupted."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberdesk.llm import archives
from emberdesk.llm.archive_formats import (
    CorruptArchiveError,
    build_arc_record,
    build_arc_version_block,
    gzip_member,
    read_arc,
    read_warc,
)
from emberdesk.llm.archives import convert_arc_to_warc, list_archives, read_warc_records
from tests.support import as_rows, make_df

ARC_V1_SAMPLE = (
    b"filedesc://old.arc 0.0.0.0 19960923142103 text/plain 65\n"
    b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n\n"
    b"http://a.test/caf\xe9 menu.html 192.0.2.7 199611041421 text/html 31\n"
    b"HTTP/1.0 200 OK\n\nfiledesc:\n\nx 3\n"
    b"dns:a.test 0.0.0.0 19961304142103 text/dns 0\n\n"
)
ARC_V2_SAMPLE = (
    b"filedesc://new.arc 0.0.0.0 19990101000000 text/plain 200 - - 0 new.arc 9\n2 0 Test\n\n"
    b"ftp://a.test/f 192.0.2.7 19990203040506789 text/plain 226 - - 83 new.arc 2\nhi\n"
)


def sha1_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_converts_arc_v1_and_v2_to_equivalent_warc_records():
    warc = b"".join(
        r.as_warc()
        for r in read_arc(io.BytesIO(ARC_V1_SAMPLE + ARC_V2_SAMPLE), "joined.arc")
    )
    records = list(read_warc(io.BytesIO(warc)))
    assert [
        (f["warc-type"], f["warc-date"], f.get("warc-target-uri")) for f, _ in records
    ] == [
        ("warcinfo", "1996-09-23T14:21:03Z", None),
        ("response", "1996-11-04T14:21:00Z", "http://a.test/caf%E9%20menu.html"),
        ("resource", "1970-01-01T00:00:00Z", "dns:a.test"),
        ("warcinfo", "1999-01-01T00:00:00Z", None),
        ("resource", "1999-02-03T04:05:06Z", "ftp://a.test/f"),
    ]
    fields, block = records[1]
    assert block == b"HTTP/1.0 200 OK\n\nfiledesc:\n\nx 3"
    assert fields["warc-payload-digest"] == sha1_label(b"filedesc:\n\nx 3")
    assert fields["warc-ip-address"] == "192.0.2.7"
    assert all(
        fields["warc-block-digest"] == sha1_label(block) for fields, block in records
    )
    assert len({fields["warc-record-id"] for fields, _ in records}) == len(records)


@pytest.mark.parametrize(
    "content",
    [
        ARC_V2_SAMPLE[:-3],
        ARC_V1_SAMPLE + b"http://b 0 0 x -5\n",
        b"b 0 0 x 0\n",
        ARC_V2_SAMPLE + b"a 0\n",
    ],
)
def test_read_arc_raises_on_corrupt_input(content):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(content), "damaged.arc"))


def make_arc_file(version: int, payloads: dict[int, bytes]) -> list[bytes]:
    header = {"URL": "http://a.test/", "Archive-date": "20010203040506"}
    blocks = [
        b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n%b" % item for item in payloads.items()
    ]
    version_block = build_arc_version_block(
        version, "crawl.arc", header["Archive-date"], "Test"
    )
    return [
        version_block,
        *[build_arc_record(version, header, block) for block in blocks],
    ]


def test_deduplicates_payloads_across_files(spark, tmp_path, as_if_huge):
    large = "é\r\n\r\nWARC/1.1".encode() * 200_000
    at_threshold = b"x" * 1_000
    below_threshold = b"x" * 999
    v1_payloads = {
        -1: at_threshold,
        2: below_threshold,
        3: b"",
        90: large,
        **{n: at_threshold for n in range(100, 140)},
    }
    v2_payloads = {500: at_threshold, 5: below_threshold, 6: b"", 7: large}
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/crawl.arc").write_bytes(b"".join(make_arc_file(1, v1_payloads)))
    (tmp_path / "in/deep/crawl.arc.gz").write_bytes(
        b"".join(map(gzip_member, make_arc_file(2, v2_payloads)))
    )
    (tmp_path / "in/cut off.arc").write_bytes(
        b"".join(make_arc_file(1, {8: at_threshold, 999: at_threshold}))[:-9]
    )

    files_df = list_archives(spark, str(tmp_path / "in"))
    edge_case_df = files_df.union(files_df).union(
        make_df(spark, [(None,)], "path string")
    )
    converted_df = convert_arc_to_warc(
        edge_case_df.withColumn("number", F.lit("x")),
        str(tmp_path / "out"),
        id_header="X-Id",
    )
    results_by_file = {Path(row["source"]).name: row for row in as_rows(converted_df)}
    assert {
        name: (row["records"], row["revisits"]) for name, row in results_by_file.items()
    } == {
        "crawl.arc": (45, 41),
        "crawl.arc.gz": (5, 1),
        "cut off.arc": (2, 1),
    }
    assert [name for name, row in results_by_file.items() if row["error"]] == [
        "cut off.arc"
    ]

    payloads = v1_payloads | v2_payloads | {8: at_threshold}
    rows = as_rows(read_warc_records(converted_df, id_header="X-Id"))
    assert sorted(row["capture_id"] for row in rows) == sorted(payloads)
    for row in rows:
        payload = payloads[row["capture_id"]]
        canonical_id = {at_threshold: 500, large: 90}.get(payload, row["capture_id"])
        expected = (
            ("response", None)
            if canonical_id == row["capture_id"]
            else ("revisit", canonical_id)
        )
        assert (row["record_type"], row["refers_to"]) == expected
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert (output_bytes.count(large), output_bytes.count(at_threshold)) == (1, 1)


def test_file_conversion_returns_same_result_on_retry(tmp_path):
    (tmp_path / "old.arc").write_bytes(ARC_V1_SAMPLE + b"cut")
    first_result, retry_result = (
        archives._convert_file(str(tmp_path / "old.arc"), iter([]), str(tmp_path))
        for _ in range(2)
    )
    assert first_result == retry_result
    assert (first_result["records"], bool(first_result["error"])) == (3, True)


def test_handles_empty_input_and_rejects_non_empty_target(spark, tmp_path):
    empty_df = make_df(spark, [], "path string")
    assert read_warc_records(convert_arc_to_warc(empty_df, str(tmp_path))).isEmpty()
    (tmp_path / "earlier.warc.gz").touch()
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(empty_df, str(tmp_path))
