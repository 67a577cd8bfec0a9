"""Command-line interface for running revenue jobs on change files and catalog queries on tables."""

from __future__ import annotations

import inspect
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from livetally.catalog import QUERIES
from livetally.model import DEFAULT_VIEW, RevenueView
from livetally.plans.batch_job import publish_order_revenue
from livetally.plans.update_text import read_latest_totals
from livetally.session import build_session
from livetally.sources.change_files import ChangeFiles
from livetally.storage.job_folder import find_obsolete_state_dirs
from livetally.streaming.liveness_job import ChangeFileLivenessJob
from livetally.streaming.revenue_job import RevenueStream

# argparse settings for each optional query parameter.
_OPTIONS = {
    "output_dir": {
        "help": "where outputs and state are kept; scratch space without it"
    },
    "moment": {"type": datetime.fromisoformat, "help": "a time in UTC"},
    "last_day": {
        "type": date.fromisoformat,
        "help": "the last day that has fully arrived",
    },
    "days": {"type": int, "help": "how far to move the cut-off"},
    "count": {"type": int, "help": "how many orders to rank"},
    "stop_after": {"type": int, "help": "the last delivery of the first run"},
    "share": {"type": float, "help": "the share of a log's rows that makes a key hot"},
    "percents": {"type": int, "nargs": "+", "help": "the percentiles to estimate"},
}


def _view_from_args(args: Namespace) -> RevenueView:
    return RevenueView(args.segment, args.cutoff)


def _change_files_from_args(args: Namespace) -> ChangeFiles:
    return ChangeFiles(args.customers, args.orders, args.lines)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update unshipped revenue per order from change files, resuming any prior run."""
    job = RevenueStream(
        spark,
        _change_files_from_args(args),
        args.output_dir,
        _view_from_args(args),
        args.strict,
    )
    job.run()
    return job.result.read()


def _run_liveness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Emit a total after every change in the change files, counting redelivered lines once.

    Lines are applied in file and position order. Each duplicate order is reported as a warning.
    """
    job = ChangeFileLivenessJob(
        spark,
        _change_files_from_args(args),
        args.output_dir,
        _view_from_args(args),
        args.strict,
    )
    job.run()
    return job.result()


def _batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish unshipped revenue per order from complete change files."""
    return publish_order_revenue(
        spark,
        _change_files_from_args(args),
        args.output_dir,
        _view_from_args(args),
        args.strict,
    )


def _run_latest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a job's text output and return the latest total for each order."""
    return read_latest_totals(spark, args.text_dir, args.by_order)


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List a job's obsolete state directories, one per line."""
    for state_dir in find_obsolete_state_dirs(spark, args.output_dir):
        print(state_dir)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    query = QUERIES[args.command]
    options = {
        name: _view_from_args(args) if name == "view" else getattr(args, name)
        for name in _get_parameter_defaults(query)
    }
    return query(spark, args.tables_dir, **options)


def _get_parameter_defaults(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _add_view_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--segment", default=DEFAULT_VIEW.segment, help="the market segment"
    )
    command.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=DEFAULT_VIEW.cutoff,
        help="the cut-off day",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="livetally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable
    ) -> ArgumentParser:
        help_text = inspect.getdoc(doc_source)
        command = commands.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--save", metavar="FOLDER", help="also write the result as Parquet"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return command

    for name, handler in {
        "stream": _run_stream,
        "liveness": _run_liveness,
        "batch": _batch,
    }.items():
        command = add_command(name, handler, handler)
        for relation in ChangeFiles._fields:
            command.add_argument(relation, help="a change file, or a folder of them")
        command.add_argument("output_dir")
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
        _add_view_arguments(command)

    latest_command = add_command("latest", _run_latest, _run_latest)
    latest_command.add_argument("text_dir")
    latest_command.add_argument(
        "--by-order", action="store_true", help="for text counted by liveness"
    )
    add_command("superseded", _run_superseded, _run_superseded).add_argument(
        "output_dir"
    )

    for name, query in QUERIES.items():
        command = add_command(name, _run_query, query)
        command.add_argument("tables_dir", help="the folder that holds <table>.parquet")
        for option, default in _get_parameter_defaults(query).items():
            if option == "view":
                _add_view_arguments(command)
            else:
                flag = "--" + option.replace("_", "-")
                command.add_argument(flag, default=default, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"livetally {args.command}", options=spark_conf)
    start_time = time.monotonic()
    result = args.run(spark, args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.schema(result.schema).parquet(args.save)
    result.show(truncate=False)
    print(f"finished in {(time.monotonic() - start_time) * 1000:.0f} ms")
