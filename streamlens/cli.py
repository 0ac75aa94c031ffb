"""Command-line interface: ``python -m streamlens {report,stream,import,backfill,compact,superseded,tail} ...``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from streamlens.catalog import JOBS, REPORTS
from streamlens.operators.health import AlarmRule
from streamlens.session import build_session
from streamlens.sources.log_files import (
    load_log_files,
    read_as_access_log,
    compute_reconciliation_totals,
)
from streamlens.sources.request_archive import RequestArchive
from streamlens.sources.scratch import scratch_scope
from streamlens.sources.sinks import publish, list_superseded_folders
from streamlens.sources.streams import DEFAULT_SITE, Source, stream_files
from streamlens.sources.tables import table_path
from streamlens.streaming.job import Mode, Run

_OPTION_TYPES = {"int": int, "float": float}


def _help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _keyword_only_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a function's keyword-only parameters, each of which becomes a CLI flag."""
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        parser.add_argument(
            flag,
            type=_OPTION_TYPES.get(annotation, str),
            default=default,
            help="default: %(default)s",
        )


def _add_subcommand(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name,
        help=_help_summary(function),
        description=inspect.getdoc(function).replace("``", ""),
    )
    parser.set_defaults(function=function)
    for param in _keyword_only_parameters(function):
        if isinstance(param.default, AlarmRule):
            for field in dataclasses.fields(AlarmRule):
                _add_flag(parser, field.name, field.type, field.default)
        else:
            _add_flag(parser, param.name, param.annotation, param.default)
    return parser


def _build_kwargs(arguments: argparse.Namespace) -> dict[str, object]:
    arg_values = vars(arguments)

    def resolve_value(param: inspect.Parameter) -> object:
        if isinstance(param.default, AlarmRule):
            return AlarmRule(
                **{
                    field.name: arg_values[field.name]
                    for field in dataclasses.fields(AlarmRule)
                }
            )
        return arg_values[param.name]

    return {
        param.name: resolve_value(param)
        for param in _keyword_only_parameters(arguments.function)
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    with scratch_scope(spark):
        result = arguments.function(spark, arguments.tables, **_build_kwargs(arguments))
        if arguments.output:
            publish(result, arguments.format, arguments.output)
        else:
            publish(result.orderBy(result.columns[:3]), "console")


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source = Source(arguments.source, arguments.format, dict(arguments.option))
    run_config = Run(
        mode=Mode(arguments.mode),
        interval=arguments.interval,
        files_per_batch=arguments.files_per_batch,
        disorder=arguments.disorder,
        heartbeat=not arguments.no_heartbeat,
    )
    arguments.function(
        spark,
        source,
        arguments.output,
        arguments.checkpoint,
        run_config,
        **_build_kwargs(arguments),
    ).wait()


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    access_log = read_as_access_log(spark, arguments.files, arguments.site)
    publish(access_log, "parquet", table_path(arguments.tables, "access_log"))


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_log_files(spark, arguments.files, arguments.table, arguments.hour)
    publish(
        compute_reconciliation_totals(spark, arguments.table).orderBy(
            "hour_start", "status"
        ),
        "console",
    )


def _run_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(*RequestArchive(spark, arguments.archive).compact(), sep="\n")


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    replaced_files = RequestArchive(spark, arguments.folder).replaced_files()
    print(*list_superseded_folders(spark, arguments.folder), *replaced_files, sep="\n")


def _run_tail(spark: SparkSession, arguments: argparse.Namespace) -> None:
    schema = (
        spark.read.option("recursiveFileLookup", "true").parquet(arguments.table).schema
    )
    publish(
        stream_files(spark, arguments.table, schema),
        "console",
        checkpoint=arguments.checkpoint,
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="streamlens", description="Analytics for web access logs and short posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    subparser_kwargs = {"required": True, "metavar": "NAME"}
    reports = add_command(
        "report", _run_report, "Run a report over stored tables."
    ).add_subparsers(**subparser_kwargs)
    for name, function in REPORTS.items():
        report = _add_subcommand(reports, name, function)
        report.add_argument(
            "--tables", required=True, help="the folder that holds the input tables"
        )
        report.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are printed",
        )
        report.add_argument(
            "--format", default="parquet", help="the result's file format"
        )

    jobs = add_command(
        "stream", _run_stream, "Run a restartable streaming job."
    ).add_subparsers(**subparser_kwargs)
    for name, function in JOBS.items():
        job = _add_subcommand(jobs, name, function)
        job.add_argument(
            "--source",
            required=True,
            help="the folder in which input lands, or a feed's address",
        )
        job.add_argument("--output", required=True)
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--format", default="parquet", help="the source's format")
        job.add_argument(
            "--option",
            type=_parse_setting,
            action="append",
            default=[],
            help="KEY=VALUE for the source",
        )
        job.add_argument(
            "--mode", choices=[mode.value for mode in Mode], default=Mode.LIVE.value
        )
        job.add_argument("--interval", type=float, help="seconds between live batches")
        job.add_argument(
            "--files-per-batch",
            type=int,
            help="take a backlog this many files at a time",
        )
        job.add_argument(
            "--disorder",
            type=int,
            default=Run.disorder,
            help="seconds to wait for rows out of order",
        )
        job.add_argument(
            "--no-heartbeat",
            action="store_true",
            help="let only arrivals move the clock",
        )

    importer = add_command(
        "import", _run_import, "Turn a web server's log files into an access-log table."
    )
    importer.add_argument(
        "--files",
        required=True,
        help="a plain or compressed log file, or a folder of them",
    )
    importer.add_argument(
        "--tables", required=True, help="the folder in which the table is made"
    )
    importer.add_argument("--site", default=DEFAULT_SITE)

    backfill = add_command(
        "backfill", _run_backfill, "Load rotated log files into a typed table."
    )
    backfill.add_argument(
        "--files", required=True, help="a folder of hour_start=<epoch seconds> folders"
    )
    backfill.add_argument("--table", required=True)
    backfill.add_argument(
        "--hour", type=int, action="append", help="load only this hour; may be repeated"
    )

    compact = add_command(
        "compact",
        _run_compact,
        "Compact the finished hours of an exported request archive.",
    )
    compact.add_argument("--archive", required=True)

    superseded = add_command(
        "superseded",
        _superseded,
        "List what earlier runs left that can now be deleted.",
    )
    superseded.add_argument(
        "--folder", required=True, help="a job's checkpoint or output"
    )

    tail = add_command(
        "tail",
        _run_tail,
        "Print the rows that a running job appends to a Parquet table.",
    )
    tail.add_argument("--table", required=True)
    tail.add_argument("--checkpoint", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
