"""Command-line interface: ``emberdesk <job> --source <folder> [options]``.

Options are generated from each job's keyword parameters, keeping ``emberdesk <job> --help`` in
sync with the code.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from emberdesk.functions.geometry import BoundingBox
from emberdesk.jobs import JOBS
from emberdesk.session import build_session
from emberdesk.sources.database import Database
from emberdesk.sources.feeds import Server
from emberdesk.sources.tables import open_table

_HELP = {
    **dict.fromkeys(
        (DataFrame, DataFrame | None),
        "a table that a job keeps, or a Parquet file or folder",
    ),
    Database: "a JSON file with the database's url and, if need be, properties and connections",
    BoundingBox: "south, north, west and east, in degrees",
    Server: "the addresses of the yearly, monthly and daily feed, or one for all",
    date: "yyyy-MM-dd",
    datetime: "yyyy-MM-ddTHH:mm:ss",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    nargs = None
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        nargs = "+"
    elif arg_type is BoundingBox:
        arg_type, nargs = float, len(BoundingBox._fields)
    is_required = parameter.default is parameter.empty
    default_help = (
        "" if is_required or parameter.default is None else "(default: %(default)s)"
    )
    parser.add_argument(
        flag,
        type=(
            arg_type
            if arg_type in (int, float)
            else getattr(arg_type, "fromisoformat", str)
        ),
        nargs=nargs,
        required=is_required,
        default=None if is_required else parameter.default,
        help=f"{_HELP.get(parameter.annotation, '')} {default_help}".strip(),
    )


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "emberdesk"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="<job>")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(job_parser, parameter)
        job_parser.add_argument("--output", help="a new Parquet folder for the result")
    return parser


def _resolve_job_arguments(
    job: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict:
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        value = getattr(options, name, None)
        if parameter.annotation is SparkSession:
            value = spark
        elif parameter.annotation in (DataFrame, DataFrame | None) and value:
            value = open_table(spark, value)
        elif parameter.annotation is BoundingBox:
            value = BoundingBox(*value)
        elif parameter.annotation is Database:
            # Read credentials from a file because CLI arguments are visible to other users.
            value = Database(spark, **json.loads(Path(value).read_text()))
        kwargs[name] = value
    return kwargs


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "emberdesk",
) -> None:
    options = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("emberdesk").setLevel(logging.INFO)
    job = jobs[options.job]
    kwargs = _resolve_job_arguments(
        job, options, SparkSession.getActiveSession() or build_session()
    )
    # The result is evaluated lazily, so writing it may still query the database.
    with kwargs["database"].discreet() if "database" in kwargs else nullcontext():
        result_df = job(**kwargs)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show()
