"""Command-line interface with subcommands for the morning run, individual loads, streaming jobs and each batch job.

A batch job is a public function that takes `(spark, data_dir, ...)` in one of `JOB_PACKAGES`. Its other parameters
become options and its docstring becomes the help text, so a new job needs no change here.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import DEFAULT_SETTINGS, ReportSettings
from tallyhouse.plans.daily_run import DailyRun
from tallyhouse.plans.loads import load
from tallyhouse.plans.report_history import archive_run
from tallyhouse.session import build_session
from tallyhouse.streaming.landing import StreamName, start_stream

JOB_PACKAGES = (
    "statements",
    "reports",
    "plans",
    "registers",
    "quality",
    "breaks",
    "matching",
    "analytics",
    "models",
)
_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date | None = None,
    statement_dir: str | None = None,
    resume: bool = False,
    keep_history: bool = False,
    database: str | None = None,
    publish_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Execute the morning run: load yesterday's statement and overwrite the four reports.

    `run_date` defaults to today in UTC. With `keep_history` the day is also added to the history tables.
    Set `database` to also copy the five tables to the Spark catalog, and `publish_dir` to export them as plain Parquet.
    """
    job = DailyRun(spark, data_dir, output_dir, statement_dir, settings)
    job.run(run_date or datetime.now(timezone.utc).date(), resume)
    if keep_history:
        archive_run(job)
    if database:
        job.copy_to_catalog(database)
    if publish_dir:
        job.publish(publish_dir)
    return job.status()


def stream(
    spark: SparkSession,
    job: StreamName,
    landing_dir: str,
    output_dir: str,
    every: timedelta | None = None,
    max_batch_bytes: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Run a streaming job on data that arrived since its last run, at trigger interval `every` or once if omitted.

    With `close`, pending alerts and bursts that were only waiting for later data are flushed when the run ends.
    """
    streaming_job = start_stream(
        spark, job, landing_dir, output_dir, every, max_batch_bytes
    )
    table = streaming_job.wait()
    return (streaming_job.close() if close else table).read()


def discover_batch_jobs() -> Iterator[Callable[..., DataFrame]]:
    for package in (
        importlib.import_module(f"tallyhouse.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public = (
                    function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    yield function


def span(text: str) -> timedelta:
    """Parse a duration such as 90s, 30m, 24h or 7d."""
    if text[-1:] not in _TIME_UNITS:
        raise argparse.ArgumentTypeError(
            f"{text!r} does not end in one of {', '.join(_TIME_UNITS)}"
        )
    return timedelta(**{_TIME_UNITS[text[-1]]: float(text[:-1])})


_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    timedelta: span,
}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in inspect.signature(function, eval_str=True).parameters.values():
        flag, type_hint, default = (
            f"--{parameter.name.replace('_', '-')}",
            parameter.annotation,
            parameter.default,
        )
        kwargs = (
            {"required": True}
            if default is parameter.empty
            else {"default": default, "help": f"default: {default}"}
        )
        converter = next(
            (
                _CONVERTERS[arg_type]
                for arg_type in _CONVERTERS
                if type_hint in (arg_type, arg_type | None)
            ),
            None,
        )
        if type_hint is ReportSettings:
            _add_options(parser, type_hint)
        elif type_hint is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif get_origin(type_hint) is Literal:
            parser.add_argument(parameter.name, choices=get_args(type_hint))
        elif converter:
            parser.add_argument(flag, type=converter, **kwargs)


def _build_arguments(
    function: Callable, options: dict[str, object]
) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    arguments = {name: options[name] for name in parameters if name in options}
    if "settings" in parameters:
        arguments["settings"] = ReportSettings(
            **_build_arguments(ReportSettings, options)
        )
    return arguments


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Reconcile wallet ledger, gateway and bank."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (run, load, stream, *discover_batch_jobs()):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__,
            help=description.partition("\n")[0],
            description=description,
        )
        _add_options(subparser, function)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = spark or build_session(f"tallyhouse {options.function.__name__}")
    result = options.function(
        spark, **_build_arguments(options.function, vars(options))
    )
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=False)
