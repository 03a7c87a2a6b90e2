"""Run a job or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wattlake.catalog import RESOLUTIONS
from wattlake.deployment import Deployment
from wattlake.germany import create_data_folder
from wattlake.session import create_session, work_scope
from wattlake.sources.http import Fetcher

QUERY_PACKAGES = (
    "plans",
    "sources",
    "jobs",
    "quality",
    "warehouse",
    "analytics",
    "forecasting",
    "streaming",
)

_TIME_RANGE_OPTIONS = {
    bound: {"type": datetime.fromisoformat, "required": True}
    for bound in ("start", "end")
}

# Maps each Deployment job to the options it accepts in addition to the common ones.
_JOB_OPTIONS = {
    "read_market": {
        **_TIME_RANGE_OPTIONS,
        "signal": {},
        "resolution": {"choices": RESOLUTIONS, "default": "hour"},
    },
    "read_weather": _TIME_RANGE_OPTIONS,
    "ingest": {
        "start_date": {"type": date.fromisoformat},
        "end_date": {"type": date.fromisoformat},
        "overwrite": {
            "action": "store_true",
            "help": "fetch stored days again and replace their outdated rows",
        },
    },
    "repair": {},
    "top_up": {},
    "refresh": {},
    "retrain": {},
    "morning": {},
    "forecast": {"day": {"type": date.fromisoformat, "required": True}},
    "publish": {"url": {"required": True}},
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    modules = (
        import_module(f"wattlake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    with work_scope(spark):
        result = _run(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "init":
        return create_data_folder(spark, args.data_dir)
    if args.command == "query":
        return all_queries()[args.name](spark, args.data_dir)
    fetcher = Fetcher() if args.live else None
    deployment = Deployment(
        spark, args.data_dir, args.now or datetime.now(UTC), args.root, fetcher
    )
    options = {option: getattr(args, option) for option in _JOB_OPTIONS[args.command]}
    return getattr(deployment, args.command)(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("data_dir", help="the data folder")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        return subparser

    subparsers.add_parser("queries", help="List the ready-made queries.")
    add_command(
        "init",
        "Start a data folder with Germany's signals, market area and weather sites.",
    )
    add_command("query", "Run a ready-made query.").add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    for name, options in _JOB_OPTIONS.items():
        job_parser = add_command(name, getattr(Deployment, name).__doc__)
        job_parser.add_argument(
            "--root",
            help="where to keep lake, warehouse and models (default: the data folder)",
        )
        job_parser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the run's clock in UTC (default: the real one)",
        )
        job_parser.add_argument(
            "--live",
            action="store_true",
            help="call the web sources instead of reading response logs",
        )
        for option, settings in options.items():
            job_parser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser
