"""Test fetching, extracting, inspecting and reading feed files."""

import hashlib
import io
import threading
import urllib.error
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberdesk.plans.feeds import files
from emberdesk.sources import file_tasks
from tests.feeds import by_hand
from tests.odd_tables import make_zip
from tests.support import as_rows, assert_same_rows, make_df, read_table_rows


def measures(content: bytes | None) -> dict:
    if content is None:
        return {"size_bytes": None, "sha256": None}
    return {"size_bytes": len(content), "sha256": hashlib.sha256(content).hexdigest()}


def list_files(directory: Path) -> list[str]:
    return sorted(
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    )


def test_archives_are_extracted_to_expected_paths(spark, odd, tmp_path):
    expected, expected_paths = [], []
    for file in read_table_rows(odd, "foco_arquivo"):
        if file["feed"] == "anual":
            status, member, content = by_hand.unpack(file)
            lineage = {"arquivo_id": file["arquivo_id"], "periodo": file["periodo"]}
            expected.append(
                {**lineage, "status": status, "member": member, **measures(content)}
            )
            expected_paths += (
                [f"{file['arquivo_id']}/{file['nome'][:-4]}.csv"] if member else []
            )
    assert {row["status"] for row in expected} == {
        "absent",
        "corrupt",
        "no_member",
        "extracted",
    }
    assert_same_rows(
        files.extract_yearly_archives(spark, odd, target=str(tmp_path)), expected
    )
    assert list_files(tmp_path) == sorted(expected_paths)


def test_inspection_detects_encodings_and_column_mismatches(spark, odd, as_if_huge):
    expected = []
    for file in read_table_rows(odd, "foco_arquivo"):
        if (content := by_hand.unpack(file)[2]) is not None:
            encoding, header, _ = by_hand.parse_csv(content)
            required_columns = set(by_hand.HEADERS[file["feed"]])
            expected.append(
                {
                    "arquivo_id": file["arquivo_id"],
                    "feed": file["feed"],
                    "encoding": encoding,
                    "missing_columns": ",".join(sorted(required_columns - set(header))),
                    "extra_columns": ",".join(sorted(set(header) - required_columns)),
                    "loadable": required_columns <= set(header),
                }
            )
    assert_same_rows(files.inspect_feed_files(spark, odd), expected)


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_line_numbers_are_preserved_across_blocks(spark, as_if_huge, request, tables):
    source = request.getfixturevalue(tables)
    expected = [
        {
            "arquivo_id": file["arquivo_id"],
            "line_no": line_no,
            "feed": file["feed"],
            **line,
        }
        for file in read_table_rows(source, "foco_arquivo")
        for line_no, line in enumerate(by_hand.raw_lines(file) or [], start=1)
    ]
    assert_same_rows(files.scan_feed_files(spark, source), expected)


@given(st.text("aé\n\r", max_size=30), st.integers(1, 12))
def test_each_line_is_read_once_for_any_block_size(tmp_path_factory, text, block_size):
    path = str(tmp_path_factory.mktemp("blocks") / "file.csv")
    args = text.encode("utf-8-sig"), path, None, "", 300, block_size
    profile, retry_profile = (file_tasks.receive_text(*args) for _ in range(2))
    lines = []
    for start, size, line_offset in profile["blocks"]:
        assert line_offset == len(lines)
        lines += file_tasks.decode_block(path, start, size, "utf-8")["text"].split("\n")
    assert lines == [
        line.removesuffix("\r") for line in text.split("\n") if line.strip("\r")
    ]
    assert (profile, profile["lines"]) == (retry_profile, len(lines))


def test_fetch_rerun_downloads_missing_files(spark, tmp_path):
    source_dir = tmp_path / "the server"
    target_dir = tmp_path / "landing 100%"
    source_dir.mkdir()
    (source_dir / "1").write_bytes(b"first")
    (source_dir / "3").write_bytes(b"")
    entries = [(1, "same.csv"), (2, "same.csv"), (3, "../../escape.csv")]
    manifest_df = make_df(
        spark,
        [(file_id, name, str(source_dir / str(file_id))) for file_id, name in entries],
        "arquivo_id bigint, nome string, url string",
    )

    def fetch() -> dict:
        rows = as_rows(files.fetch_feed_files(manifest_df, target=str(target_dir)))
        return {row["arquivo_id"]: (row["status"], row["size_bytes"]) for row in rows}

    assert fetch() == {1: ("fetched", 5), 2: ("failed", None), 3: ("fetched", 0)}
    (source_dir / "2").write_bytes(b"second")
    assert fetch() == {1: ("fetched", 5), 2: ("fetched", 6), 3: ("fetched", 0)}
    assert list_files(target_dir / "files") == [
        "1/same.csv",
        "2/same.csv",
        "3/-.-..-escape.csv",
    ]


class FakeResponse(io.BytesIO):
    """Fake HTTP response; ``length`` is the number of bytes still expected."""

    length = 0


def fetch_with_mock_response(
    monkeypatch, response_factory, target_dir: Path, timeout_s: float = 300
) -> dict:
    monkeypatch.setattr(
        file_tasks.urllib.request, "urlopen", lambda url, timeout: response_factory()
    )
    return file_tasks.fetch(
        "https://example.org/feed.csv", str(target_dir / "feed.csv"), timeout_s
    )


def test_download_writes_complete_file(monkeypatch, tmp_path):
    assert (
        fetch_with_mock_response(monkeypatch, lambda: FakeResponse(b"abc"), tmp_path)[
            "size_bytes"
        ]
        == 3
    )
    assert (tmp_path / "feed.csv").read_bytes() == b"abc"


def test_failed_downloads_report_error_and_leave_no_file(monkeypatch, tmp_path):
    def raise_not_found():
        raise urllib.error.HTTPError("", 404, "Not Found", {}, None)

    def make_truncated_response():
        response = FakeResponse(b"ab")
        response.length = 1
        return response

    assert (
        "404"
        in fetch_with_mock_response(monkeypatch, raise_not_found, tmp_path)["error"]
    )
    assert (
        "1 bytes early"
        in fetch_with_mock_response(monkeypatch, make_truncated_response, tmp_path)[
            "error"
        ]
    )
    assert (
        "gave up"
        in fetch_with_mock_response(
            monkeypatch, lambda: FakeResponse(b"a"), tmp_path, -1
        )["error"]
    )
    assert list_files(tmp_path) == []


def test_blocked_read_times_out(monkeypatch, tmp_path):
    unblock_event = threading.Event()
    monkeypatch.setattr(
        file_tasks, "open_file", lambda _: unblock_event.wait() and FakeResponse()
    )
    result = file_tasks.fetch(
        "/a/folder/feed.csv", str(tmp_path / "feed.csv"), timeout_s=0.2
    )
    unblock_event.set()
    assert (result, list_files(tmp_path)) == ({"error": "gave up after 0.2 s"}, [])


def test_long_filename_or_missing_url_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "served").write_bytes(b"abc")
    url = str(tmp_path / "served")
    entries = [
        (1, "é" * 300, url),
        (2, "a.csv", None),
        (3, None, url),
        (4, "a.csv", "no://x/"),
    ]
    manifest_df = make_df(spark, entries, "arquivo_id bigint, nome string, url string")
    result_df = files.fetch_feed_files(manifest_df, target=str(tmp_path / "landing"))
    assert dict(result_df.select("arquivo_id", "size_bytes").collect()) == {
        1: 3,
        2: None,
        3: 3,
        4: None,
    }


def test_fetch_verifies_checksum_of_existing_file(tmp_path):
    source_path = tmp_path / "served"
    target_path = tmp_path / "landed"
    source_path.write_bytes(b"right")
    target_path.write_bytes(b"rotten")
    result = file_tasks.fetch(
        str(source_path), str(target_path), 300, measures(b"right")["sha256"]
    )
    assert Path(result["path"]).read_bytes() == b"right"
    mismatch_result = file_tasks.fetch(
        str(source_path), str(target_path), 300, measures(b"other")["sha256"]
    )
    assert mismatch_result == {"error": file_tasks.CHECKSUM_MISMATCH}


@pytest.mark.parametrize("good_reads", range(6))
def test_storage_error_fails_task_instead_of_marking_archive_corrupt(
    monkeypatch, tmp_path, good_reads
):
    class FailingStream(io.BytesIO):
        reads = 0

        def size(self) -> int:
            return len(self.getvalue())

        def read(self, size: int) -> bytes:
            self.reads += 1
            if self.reads > good_reads:
                raise OSError("the disk is away")
            return super().read(size)

    monkeypatch.setattr(
        file_tasks,
        "open_file",
        lambda _: FailingStream(make_zip({"a.csv": b"content"})),
    )
    with pytest.raises(file_tasks.StorageError):
        file_tasks.extract("archive.zip", "a.csv", str(tmp_path / "a.csv"))
    assert list_files(tmp_path) == []
