import pyarrow.parquet as pq

from emberdesk.cli import build_parser, main
from emberdesk.llm.jobs import JOBS
from tests.llm.corpus import make_documents, random_text
from tests.llm.test_archives import ARC_V1_SAMPLE


def test_help_lists_all_jobs():
    help_text = build_parser(JOBS).format_help()
    assert all(name in help_text for name in JOBS)


def test_unique_documents_are_exported_as_shards(spark, tmp_path):
    raw_dir, unique_dir, shards_dir = (
        str(tmp_path / name) for name in ("raw", "unique", "shards")
    )
    texts = [random_text(n % 4, 100) for n in range(8)]
    make_documents(spark, texts).write.parquet(f"{raw_dir}/documents.parquet")
    main(
        [
            "unique_documents",
            "--source",
            raw_dir,
            "--output",
            f"{unique_dir}/documents.parquet",
        ],
        JOBS,
    )
    main(
        [
            "export_shards",
            "--source",
            unique_dir,
            "--target",
            shards_dir,
            "--shard-bytes",
            "1400",
        ],
        JOBS,
    )
    output = pq.read_table(shards_dir).to_pydict()
    assert sorted(output["doc_id"]) == [0, 1, 2, 3]
    assert sorted(zip(output["shard"], output["slot"])) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_converts_archive_directory(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(ARC_V1_SAMPLE)
    target_dir = str(tmp_path / "warc")
    report_dir = str(tmp_path / "report")
    options = [
        "--source",
        str(tmp_path),
        "--target",
        target_dir,
        "--output",
        report_dir,
    ]
    main(["convert_archives", *options], JOBS)
    assert pq.read_table(report_dir, columns=["records", "error"]).to_pylist() == [
        {"records": 3, "error": None}
    ]
