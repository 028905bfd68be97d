"""Restore event-time order in keyed tables and streams."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import SparkSession

from seriate.forms import OutputFormat, Lists, Pages, Rows
from seriate.operators import strategies
from seriate.order import EventOrder
from seriate.plans.catalog import discover_jobs
from seriate.plans.inflow import StreamOptions
from seriate.rules import (
    BY_FLUSH,
    BY_GAP,
    DEFAULT_GAP_MS,
    INDEXED,
    STRATEGIES,
    get_session_rule,
)
from seriate.sources.folders import Folder
from seriate.streaming.rows import NumberRows
from seriate.streaming.runner import OrderedStream
from seriate.streaming.sessions import CloseSessions
from seriate.streaming.watermarks import Trailing

REORDER = "reorder"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, AnalysisException, IllegalArgumentException) as error:
        parser.error(str(error).splitlines()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="the file or folder to read")
    common.add_argument(
        "--format", default="parquet", help="any format that Spark reads"
    )
    common.add_argument(
        "--schema", help="the input's columns as DDL; a stream needs them"
    )
    common.add_argument("--output", required=True, help="the folder to write")
    common.add_argument(
        "--keys", nargs="+", required=True, help="the columns that identify a key"
    )
    common.add_argument("--time", required=True, help="a timestamp or epoch ms column")
    common.add_argument(
        "--ties", nargs="+", default=[], help="columns that order equal times"
    )
    common.add_argument("--strategy", choices=[*STRATEGIES, REORDER], default=BY_GAP)
    common.add_argument("--marker", help="the SQL condition that an end marker meets")
    common.add_argument("--gap-ms", type=int, default=DEFAULT_GAP_MS)
    common.add_argument(
        "--form",
        choices=["lists", "pages", "rows"],
        help=f"how to write a session; the default is rows for {BY_FLUSH} and else lists",
    )
    common.add_argument(
        "--page-rows", type=int, default=10_000, help="the size of a page"
    )

    add_command("table", _reorder_table, common)
    stream_parser = add_command("stream", _reorder_stream, common)
    stream_parser.add_argument(
        "--delay-ms", type=int, required=True, help="how long to wait for rows"
    )
    stream_parser.add_argument(
        "--until", choices=["stopped", "caught-up", "end"], default="stopped"
    )

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    run_parser.add_argument(
        "--result", help="a new folder for the result; otherwise it is shown"
    )
    run_parser.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="job parameters"
    )
    return parser


def _reorder_table(options: argparse.Namespace) -> None:
    """Reorder an input table by event time and write it to a new folder."""
    order = EventOrder(options.keys, options.time, options.ties)
    df = _get_spark_session().read.load(options.input, options.format, options.schema)
    if options.strategy == REORDER:
        result = strategies.reorder(df, order)
    else:
        rule = get_session_rule(options.strategy, options.marker, options.gap_ms)
        result = _form(options).of(df, order, rule)
    result.write.parquet(options.output)


def _reorder_stream(options: argparse.Namespace) -> None:
    """Reorder a file stream by event time; reuse the output folder to resume."""
    order = EventOrder(options.keys, options.time, options.ties)
    stream = _get_spark_session().readStream.load(
        options.input, options.format, options.schema
    )
    if options.strategy == REORDER:
        consumer = NumberRows(order)
    else:
        rule = get_session_rule(options.strategy, options.marker, options.gap_ms)
        consumer = CloseSessions(order, rule, _form(options))
    job = OrderedStream(
        Folder(_get_spark_session(), options.output),
        consumer,
        Trailing(options.delay_ms),
    )
    if options.until == "stopped":
        job.start(order.with_time(stream)).awaitTermination()
    else:
        job.catch_up(order.with_time(stream), input_ended=options.until == "end")


def _form(options: argparse.Namespace) -> OutputFormat:
    list_format = Lists(with_index=options.strategy == INDEXED)
    formats = {"lists": list_format, "pages": Pages(options.page_rows), "rows": Rows()}
    return formats[
        options.form or ("rows" if options.strategy == BY_FLUSH else "lists")
    ]


def _list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs and their parameters."""
    for name, job in discover_jobs().items():
        print(
            name,
            *(
                f"{parameter}={value}"
                for parameter, value in _get_default_params(job).items()
            ),
        )
        print("   ", inspect.getdoc(job).splitlines()[0])


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on the declared tables."""
    job = discover_jobs()[options.job]
    parameters = dict(map(_parse_parameter, options.set))
    unknown = parameters.keys() - _get_default_params(job).keys()
    if unknown:
        raise ValueError(f"{options.job} has no parameters {sorted(unknown)}")
    result = job(_get_spark_session(), options.data, **parameters)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _get_default_params(job: Callable) -> dict[str, object]:
    """Return a job's parameter defaults, plus the `StreamOptions` defaults for a streaming job."""
    job_params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in job_params}
    if defaults.pop("feed", None):
        defaults |= {
            name: value
            for name, value in vars(StreamOptions()).items()
            if name not in defaults
        }
    return defaults


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except ValueError:
        return name, raw_value


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("seriate")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
