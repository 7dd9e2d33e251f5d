"""Command-line interface. Exits with code 1 when a quality gate or data test fails, so schedulers detect it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from threadmart import schemas
from threadmart.models.payload_columns import PayloadColumn
from threadmart.plans import (
    backfill,
    daily,
    evolution,
    incremental,
    loading,
    maintenance,
    refresh,
    reports,
    testing,
    views,
)
from threadmart.plans.builds import CastErrorPolicy
from threadmart.plans.journal import QualityGateError, read_journals
from threadmart.quality.suites import LAYER_CHECKS, Check, parse_checks
from threadmart.session import build_session
from threadmart.sources import ndjson
from threadmart.sources.inputs import read_parquet
from threadmart.storage.warehouse import Warehouse
from threadmart.streaming import ingest, monitoring, posts
from threadmart.streaming.runner import run_stream

log = logging.getLogger(__name__)

STREAMS = {
    job.name: job
    for job in (
        ingest.LINES_TO_BRONZE,
        ingest.BRONZE_TO_SILVER,
        posts.DAILY_ACTIVITY,
        posts.POST_TRACKER,
        monitoring.FRESHNESS_WINDOWS,
        monitoring.FRESH_INTERVALS,
        monitoring.THROTTLE_RECOVERIES,
    )
}


def _cmd_adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register existing Parquet files of envelopes in bronze without copying them."""
    warehouse.adopt_bronze(args.path)


def _cmd_daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load landed responses, then build and test silver and gold with quality gates."""
    options = ("clock", "layers", "run_id", "on_fault", "stop_after", "incremental")
    daily.run_daily(
        warehouse,
        args.responses,
        declared=args.tests,
        **{name: getattr(args, name) for name in options},
    )


def _cmd_load_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load newline-delimited JSON files into bronze."""
    load = loading.merge_files if args.merge else loading.load_files
    load(warehouse, ndjson.read_batch_files(warehouse.spark, args.path))


def _cmd_refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild every model, then run every test."""
    report = refresh.full_refresh(warehouse, args.on_fault, args.tests)
    report.models.show(truncate=False)
    if not report.passed:
        raise QualityGateError("Data tests failed")


def _cmd_test(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run data tests on the stored silver and gold tables without rebuilding them."""
    outcome = testing.check_layers(warehouse, args.layers, args.tests)
    outcome.results.show(outcome.results.count(), truncate=False)
    if not outcome.passed:
        raise QualityGateError("Data tests failed")


def _cmd_reports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the star schema reports from the stored silver and gold tables and print their paths."""
    reports.write_reports(
        warehouse,
        read_parquet(warehouse.spark, args.watchlist, schemas.WATCHLIST),
        args.only,
    )
    for name in args.only:
        print(name, *reports.report_table(warehouse, name).current_paths())


def _cmd_publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register the models in a session catalog database, where they stay up to date with later builds."""
    views.publish(warehouse, args.database)


def _cmd_add_columns(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add columns extracted from post payloads to silver, for both existing and future rows."""
    evolution.add_columns(warehouse, args.columns)


def _cmd_maintain(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact each model's merges, expire old versions, and print the directories that are safe to delete."""
    for name in args.models or warehouse.models():
        for path in maintenance.maintain(warehouse.model(name), args.keep_versions):
            print(path)


def _cmd_increment(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally process new bronze rows into silver and gold."""
    incremental.run_increment(warehouse, args.on_fault)


def _cmd_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the archive into silver and backfill the fact table for a date range."""
    backfill.merge_archive(
        warehouse, read_parquet(warehouse.spark, args.path, schemas.POST_ARCHIVE)
    )
    backfill.backfill_fact(warehouse, args.first_day, args.last_day)


def _cmd_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact bronze, including adopted files, into a few files per day."""
    loading.compact_bronze(warehouse.bronze)


def _cmd_obsolete(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the directories that are no longer needed by any table."""
    for path in warehouse.obsolete_paths():
        print(path)


def _cmd_export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export bronze as newline-delimited JSON and print the output directory."""
    export = ndjson.export_table(warehouse)
    ndjson.export_envelopes(warehouse.bronze.read(), export)
    print(*export.current_paths())


def _cmd_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge new Parquet files from an input directory into a live table."""
    run_stream(STREAMS[args.job], warehouse, args.inbox, args.every)


def _cmd_runs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the latest stage outcomes."""
    read_journals(warehouse).orderBy("recorded_at", ascending=False).show(
        args.rows, truncate=False
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _cmd_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    views.register_temp_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query against a directory of input tables."""
    _write_or_show(args.query(spark, args.data), args.output)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(import_module(f"threadmart.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot find the query {name}: {error}"
        ) from error


def _load_checks(path: str) -> tuple[Check, ...]:
    return parse_checks(Path(path).read_text(encoding="utf-8"))


def _parse_payload_column(text: str) -> PayloadColumn:
    return PayloadColumn(*text.split(":"))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadmart", description="A layered warehouse of forum posts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action, default_policy: CastErrorPolicy | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if action is not _cmd_query:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder that holds the tables"
            )
        if default_policy:
            subparser.add_argument(
                "--on-fault",
                type=CastErrorPolicy,
                default=default_policy,
                metavar="{drop,fail,quarantine}",
            )
        return subparser

    add_command("adopt", _cmd_adopt).add_argument("path")
    daily_parser = add_command("daily", _cmd_daily, CastErrorPolicy.QUARANTINE)
    daily_parser.add_argument(
        "--responses",
        help="Parquet files of landed responses, best in folders named batch_day=<day>",
    )
    daily_parser.add_argument(
        "--clock",
        type=_parse_timestamp,
        help="ISO 8601, UTC unless it says otherwise; by default now",
    )
    daily_parser.add_argument(
        "--layers", nargs="+", choices=daily.LAYERS, default=daily.LAYERS
    )
    daily_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    daily_parser.add_argument("--stop-after", metavar="STAGE")
    daily_parser.add_argument(
        "--incremental",
        action="store_true",
        help="merge the new envelopes instead of rebuilding",
    )
    load_parser = add_command("load-files", _cmd_load_files)
    load_parser.add_argument("path")
    load_parser.add_argument(
        "--merge",
        action="store_true",
        help="skip known envelopes and broken lines, not whole files",
    )
    test_parser = add_command("test", _cmd_test)
    test_parser.add_argument(
        "--layers", nargs="+", choices=LAYER_CHECKS, default=tuple(LAYER_CHECKS)
    )
    for checks_parser in (
        daily_parser,
        add_command("refresh", _cmd_refresh, CastErrorPolicy.DROP),
        test_parser,
    ):
        checks_parser.add_argument(
            "--tests",
            type=_load_checks,
            default=(),
            help="a JSON file of further tests",
        )
    reports_parser = add_command("reports", _cmd_reports)
    reports_parser.add_argument(
        "--watchlist",
        required=True,
        help="Parquet files of the communities and their topics",
    )
    reports_parser.add_argument(
        "--only", nargs="+", choices=reports.REPORTS, default=tuple(reports.REPORTS)
    )
    add_command("publish", _cmd_publish).add_argument("database")
    add_columns_parser = add_command("add-columns", _cmd_add_columns)
    add_columns_parser.add_argument(
        "columns", nargs="+", type=_parse_payload_column, metavar="NAME:PATH:TYPE"
    )
    maintain_parser = add_command("maintain", _cmd_maintain)
    maintain_parser.add_argument(
        "--models", nargs="+", help="by default silver and all of gold"
    )
    maintain_parser.add_argument("--keep-versions", type=int, default=1)
    add_command("increment", _cmd_increment, CastErrorPolicy.QUARANTINE)
    backfill_parser = add_command("backfill", _cmd_backfill)
    backfill_parser.add_argument("path")
    backfill_parser.add_argument("--first-day", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last-day", type=date.fromisoformat, required=True)
    add_command("compact", _cmd_compact)
    add_command("obsolete", _cmd_obsolete)
    add_command("export", _cmd_export)
    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    add_command("runs", _cmd_runs).add_argument("--rows", type=int, default=20)
    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("statement")
    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "query",
        type=_resolve_query,
        help="module and function, as analytics.activity.activity_spikes",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    for output_parser in (sql_parser, query_parser):
        output_parser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threadmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.action(
            spark if args.action is _cmd_query else Warehouse(spark, args.warehouse),
            args,
        )
    except (QualityGateError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
