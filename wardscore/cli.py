"""Command-line interface. Run it with `python -m wardscore`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardscore.errors import QualityGateError, WardscoreError
from wardscore.feeds import FEEDS
from wardscore.jobs.ingest import create_raw_tables, link_history
from wardscore.jobs.publish import refresh_dashboard
from wardscore.jobs.refresh import refresh_from, refresh_fully_checked_from
from wardscore.jobs.run import Run
from wardscore.queries.catalog import all_queries
from wardscore.scratch import staged
from wardscore.session import build_session, local_settings
from wardscore.sources.inputs import Inputs
from wardscore.sources.lakehouse import BENCHMARKS, Lakehouse
from wardscore.sources.landing import read_csv_downloads
from wardscore.sql import run_sql

MAX_DISPLAY_ROWS = 50


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(local_settings(args.local) if args.local else None)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    run = Run.at(args.now) if args.now else None
    options = {
        "run": run,
        "state": args.state,
        "moment": args.as_of,
        "questions": args.question,
    }
    parameters = {name: value for name, value in options.items() if value is not None}
    if unknown := sorted(
        parameters.keys() - inspect.signature(query).parameters.keys()
    ):
        raise WardscoreError(f"{args.name} has no parameter {', '.join(unknown)}")
    result = query(_create_session(args), args.inputs, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _cmd_refresh(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    run = Run.at(args.now, args.run_id)
    lake = Lakehouse(spark, args.lakehouse)
    if args.inputs:
        inputs = Inputs(spark, args.inputs)
        downloads = inputs.downloads()
        link_history(lake, inputs)
        _load_and_publish(lake, downloads, run, args.all_checks)
    else:
        with staged(read_csv_downloads(spark, args.csv, run.id, run.now)) as downloads:
            create_raw_tables(lake, like=downloads)
            _load_and_publish(lake, downloads, run, args.all_checks)


def _load_and_publish(
    lake: Lakehouse, downloads: DataFrame, run: Run, all_checks: bool
) -> None:
    if not all_checks:
        refresh_from(lake, downloads, run)
    elif blocking_checks := refresh_fully_checked_from(lake, downloads, run)[
        -1
    ].blocked_by:
        raise QualityGateError(f"publishing is blocked by {', '.join(blocking_checks)}")
    print(f"run {run.id} published {lake.serving(BENCHMARKS).read().count()} hospitals")


def _cmd_dashboard(args: argparse.Namespace) -> None:
    lake = Lakehouse(_create_session(args), args.lakehouse)
    _show(
        refresh_dashboard(
            lake, lake.check_log().read(), args.state, Run.at(args.now).now
        )
    )


def _table(args: argparse.Namespace) -> None:
    lake = Lakehouse(_create_session(args), args.lakehouse)
    raw_tables = {table.path: table for table in map(lake.raw, FEEDS)}
    _show(raw_tables.get(lake.folder(args.name), lake.table(args.name)).read())


def _cmd_sql(args: argparse.Namespace) -> None:
    _show(
        run_sql(
            Lakehouse(_create_session(args), args.lakehouse),
            args.statement,
            dict(args.parameter),
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardscore", description="Hospital quality scorecards on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for small inputs",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lakehouse", required=True, help="root folder of the stored tables"
    )
    time_parser = argparse.ArgumentParser(add_help=False)
    time_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the run's time, in UTC",
    )

    command = commands.add_parser(
        "refresh",
        parents=[lake_parser, time_parser],
        help="load, curate, check and publish",
    )
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--inputs", help="folder of Parquet input tables")
    source.add_argument(
        "--csv",
        help="folder holding <feed>/*.csv, loaded as one batch named after the run",
    )
    command.add_argument(
        "--run-id",
        help="give a stopped run's ID to finish it; by default the run's time",
    )
    command.add_argument(
        "--all-checks",
        action="store_true",
        help="check all tables and quarantine orphan rows",
    )
    command.set_defaults(handler=_cmd_refresh)

    command = commands.add_parser(
        "dashboard",
        parents=[lake_parser, time_parser],
        help="store the ten dashboard tiles",
    )
    command.add_argument("--state", required=True, help="state of the hospital lookup")
    command.set_defaults(handler=_cmd_dashboard)

    command = commands.add_parser(
        "table", parents=[lake_parser], help="show a stored table"
    )
    command.add_argument(
        "name", help="path below the root, such as gold/gold_scorecard"
    )
    command.set_defaults(handler=_table)

    command = commands.add_parser(
        "sql", parents=[lake_parser], help="query the stored tables by name"
    )
    command.add_argument(
        "statement",
        help="such as: SELECT * FROM gold_hospital_scorecard WHERE state = :state",
    )
    command.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    command.set_defaults(handler=_cmd_sql)

    command = commands.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument(
        "--inputs", required=True, help="folder of Parquet input tables"
    )
    command.add_argument(
        "--output",
        help="new folder for the whole result, instead of showing its first rows",
    )
    command.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's time, for stamps and ages"
    )
    command.add_argument("--state", help="for lookups within one state")
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the past moment, for snapshots"
    )
    command.add_argument(
        "--question", action="append", help="for the profile search; may be repeated"
    )
    command.set_defaults(handler=_cmd_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        handler=_cmd_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardscore").setLevel(logging.INFO)
    try:
        args.handler(args)
    except WardscoreError as error:
        print(f"wardscore: {error}", file=sys.stderr)
        return 1
    return 0
