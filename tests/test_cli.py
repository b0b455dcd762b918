"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from emberdesk import cli
from emberdesk.functions.geometry import BoundingBox
from emberdesk.jobs import JOBS
from emberdesk.sources.feeds import FEED_COLUMNS, DAILY
from tests.odd_tables import make_feed_file
from tests.support import assert_same_rows, write_tables


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    options = parse(
        "open_case_aging --source in --areas 0001 0002 --as-of 2024-05-06".split()
    )
    assert (options.areas, options.as_of) == (["0001", "0002"], date(2024, 5, 6))
    options = parse(
        "export_case_report --source in --target out --run-at 2024-05-06T07:08".split()
    )
    assert (options.run_at, options.state_code) == (datetime(2024, 5, 6, 7, 8), "BA")
    options = parse("load_hotspots_daily --source in --days 20240506".split())
    assert (options.days, options.target) == (["20240506"], None)
    assert parse(
        "backfill_missing_periods --source in --server a b c".split()
    ).server == [*"abc"]
    assert parse("publish_imagery_layers --source in --rebuild".split()).rebuild is True


def test_every_job_shows_its_docstring_in_help(capsys):
    parser = cli.build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_runs_job_and_writes_output(spark, small, tmp_path):
    output = str(tmp_path / "result")
    box = BoundingBox(south=-13.5, north=-8, west=-47, east=-37)
    cli.main(
        [
            "misplaced_hotspots",
            "--source",
            small,
            "--box",
            *map(str, box),
            "--output",
            output,
        ]
    )
    expected = JOBS["misplaced_hotspots"](spark, small, box=box)
    assert_same_rows(spark.read.parquet(output), expected)


def test_publishes_loaded_rows_to_database_without_intermediate_copy(spark, tmp_path):
    csv_text = f"{','.join(FEED_COLUMNS)}\n1,2,2024-01-01 00:00:00,,,BAHIA,,"
    folder = write_tables(
        tmp_path, foco_arquivo=[make_feed_file(DAILY, "20240101", csv_text, 1)]
    )
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    (tmp_path / "maps.json").write_text('{"url": "jdbc:derby:memory:maps;create=true"}')
    cli.main(f"load_hotspots_daily --source {folder} --target {folder}".split())
    cli.main(
        f"publish_hotspots_to_database --hotspots {folder}/foco_calor"
        f" --database {folder}/maps.json --output {folder}/published".split()
    )
    assert spark.read.parquet(f"{folder}/published").count() == 1
