"""Command-line interface. See ``python -m quotemill --help``."""

import argparse
import importlib
import logging
import pkgutil
from collections.abc import Callable, Sequence
from inspect import getdoc, getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp

from quotemill import plans
from quotemill.jobs.fetch import ingest_pages
from quotemill.operators.dashboards import build_file_dashboards, build_saved_dashboards
from quotemill.operators.flat_tables import clean_table
from quotemill.outputs import (
    DATABASE_KINDS,
    DATABASE_SETTING,
    JDBC_SETTINGS_PREFIX,
    OUTPUT_DIR_SETTING,
    PASSWORD_ENV_VAR,
    Outputs,
)
from quotemill.profiles import BY_SETTINGS, NULL_KEEP, PROFILES
from quotemill.session import build_session
from quotemill.sinks.dashboard_files import DashboardFiles
from quotemill.sources.csv_folder import read_csv_folder, read_flat_csv
from quotemill.sources.tables import read_table
from quotemill.sources.web import Fetcher
from quotemill.streaming.csv_files import DashboardStatusService
from quotemill.streaming.pages import SnapshotService, UptimeService
from quotemill.streaming.quotes import (
    QuoteHistoryService,
    SnapshotStatisticsService,
    WindowPriceService,
)

SERVICES = {
    "snapshots": SnapshotService,
    "uptime": UptimeService,
    "dashboard_status": DashboardStatusService,
    "quote_history": QuoteHistoryService,
    "snapshot_statistics": SnapshotStatisticsService,
    "window_prices": WindowPriceService,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules in ``plans``, keyed by name."""
    modules = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        if not module.endswith("_sql")
        for name, function in getmembers(importlib.import_module(module), isfunction)
        if function.__module__ == module and not name.startswith("_")
    }


def _save_result(spark: SparkSession, job_name: str, result_df: DataFrame) -> None:
    table = Outputs.for_job(spark, job_name).table("result")
    table.replace(result_df).show()
    print(f"The whole result is in {table.current_folder()}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _save_result(spark, args.query, discover_queries()[args.query](spark, args.input))


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = BY_SETTINGS if args.settings else PROFILES[args.profile]
    options = (
        {"rules": rules, "settings_dir": args.settings}
        if args.service == "snapshots"
        else {}
    )
    service = SERVICES[args.service](Outputs.for_job(spark, args.service), **options)
    service.start(args.input, args.once, args.max_files_per_batch).awaitTermination()


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    sources_df = read_table(spark, args.input, "quote_sources")
    pages_df = ingest_pages(
        sources_df, args.output, Fetcher(args.user_agent, args.timeout)
    )
    pages_df.groupBy("http_status").count().show()


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build dashboards from a directory of CSV files.

    Files written by the scrape job are already cleaned, and only their current version is read.
    """
    sink = DashboardFiles(spark, args.input)
    if sink.current_folder():
        dashboards_df = build_saved_dashboards(sink.read())
    else:
        dashboards_df = build_file_dashboards(
            read_csv_folder(spark, args.input), PROFILES[args.profile]
        )
    _save_result(spark, "dashboards", dashboards_df)


def _clean_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    raw_df = read_flat_csv(spark, args.input)
    profile = PROFILES[args.profile]
    _save_result(
        spark,
        "clean_csv",
        clean_table(raw_df, profile, localtimestamp(), not args.fractions),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill")
    subparsers = parser.add_subparsers(dest="command", required=True)

    io_args, db_args, profile_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    io_args.add_argument("--input", required=True, help="the folder to read from")
    io_args.add_argument(
        "--output", required=True, help="the folder to save results under"
    )
    db_args.add_argument(
        "--database", choices=DATABASE_KINDS, help="where database tables go"
    )
    db_args.add_argument(
        "--jdbc-url", help=f"the database; its password is ${PASSWORD_ENV_VAR}"
    )
    db_args.add_argument("--jdbc-table")
    db_args.add_argument("--jdbc-user")
    profile_args.add_argument("--profile", choices=PROFILES, default=NULL_KEEP.name)

    def add_command(
        name: str, action: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[io_args, *parents]
        )
        subparser.set_defaults(action=action)
        return subparser

    subparsers.add_parser("list", help="list the named queries")
    run = add_command("run", _run, "run a named query and save its result", db_args)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    serve = add_command(
        "serve", _serve, "run a service every 30 minutes", db_args, profile_args
    )
    serve.add_argument("service", choices=SERVICES)
    serve.add_argument(
        "--once", action="store_true", help="process what has landed and stop"
    )
    serve.add_argument(
        "--settings", help="a folder whose quote_sources overrule --profile"
    )
    serve.add_argument("--max-files-per-batch", type=int)
    fetch = add_command(
        "fetch", _fetch, "fetch every source's page into OUTPUT/raw_pages.parquet"
    )
    fetch.add_argument("--user-agent", default=Fetcher.user_agent)
    fetch.add_argument(
        "--timeout", type=float, default=Fetcher.timeout_seconds, help="in seconds"
    )
    add_command(
        "dashboards",
        _dashboards,
        "draw the dashboard of each CSV file in a folder",
        profile_args,
    )
    clean = add_command(
        "clean-csv",
        _clean_csv,
        "clean CSV files with loosely named columns",
        profile_args,
    )
    clean.add_argument(
        "--fractions", action="store_true", help="changes are not in percent"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    spark.conf.set(OUTPUT_DIR_SETTING, args.output)
    for option, value in vars(args).items():
        if option.startswith("jdbc_") and value:
            spark.conf.set(JDBC_SETTINGS_PREFIX + option.removeprefix("jdbc_"), value)
    if getattr(args, "database", None):
        spark.conf.set(DATABASE_SETTING, args.database)
    args.action(spark, args)
