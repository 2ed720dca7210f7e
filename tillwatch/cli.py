"""Load, query and maintain a store of merchant payments."""

from __future__ import annotations

import json
import logging
import signal
import sys
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.errors import CheckFailed, ConflictError
from tillwatch.functions.clock import instant, month_range
from tillwatch.operators.health import MAX_DATA_FILES, MAX_WATCHLIST_SIZE
from tillwatch.plans import (
    backfill,
    backup,
    compaction,
    costs,
    dashboards,
    verification,
)
from tillwatch.plans.custom_rollups import RollupSpec, add_rollup
from tillwatch.plans.inventory import column_compression, partition_inventory
from tillwatch.plans.investigations import INVESTIGATIONS
from tillwatch.plans.repair import repair_rollup_drift
from tillwatch.plans.retention import EXPIRING_TABLES, apply_retention, set_retention
from tillwatch.plans.views import run_sql
from tillwatch.session import build_session
from tillwatch.sources.csv_files import export_csv, read_csv
from tillwatch.sources.dataset import stream_files
from tillwatch.sources.store import RETIRED, Store, create_store, drop_table
from tillwatch.sources.tables import PARTITION_GRAINS
from tillwatch.streaming.ingest import make_retention_hook, stream_ingest
from tillwatch.streaming.refresh import start_refresh_stream
from tillwatch.streaming.sink import DEFAULT_TRIGGER_INTERVAL

Command = Callable[[Store, Namespace], None]

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)

DASHBOARDS = {
    "operations": dashboards.refresh_operations,
    "history": dashboards.refresh_history,
    "monitoring": dashboards.refresh_monitoring,
}

# User-actionable errors, reported with a message instead of a traceback.
EXPECTED_ERRORS = (
    AnalysisException,
    CheckFailed,
    ConflictError,
    FileExistsError,
    FileNotFoundError,
    LookupError,
    ValueError,
)


def init(store: Store, _: Namespace) -> None:
    """Create the four core tables. Existing tables keep their data."""
    create_store(store.spark, store.folder.path)


def retention(store: Store, args: Namespace) -> None:
    """Set the retention period of the raw events and the minute rollup (initially 90 days)."""
    set_retention(store, args.days, [args.table] if args.table else EXPIRING_TABLES)


def rollup(store: Store, args: Namespace) -> None:
    """Add a custom rollup, backfill it from the stored events, and register it for ingestion."""
    added = add_rollup(store, RollupSpec(**json.loads(args.definition.read_text())))
    print("added" if added else "it was there already")


def load_history(store: Store, args: Namespace) -> None:
    """Overwrite the merchants and the selected months of the daily rollup from exports."""
    history_df = _read(store, args.history, schemas.HISTORY, args.format)
    merchants_df = _read(store, args.merchants, schemas.MERCHANT_EXPORT, args.format)
    print(
        f"loaded {backfill.backfill_history(store, history_df, merchants_df, args.months):,} payments"
    )


def load_merchants(store: Store, args: Namespace) -> None:
    """Overwrite the merchants table from an export."""
    merchants_df = _read(store, args.merchants, schemas.MERCHANT_EXPORT, args.format)
    backfill.replace_merchants(store, merchants_df)


def ingest(store: Store, args: Namespace) -> None:
    """Stream feed files into the store until stopped, applying compaction and retention."""
    clock = partial(instant, args.as_of)
    feed_df = stream_files(store.spark, args.feed, schemas.EVENT_FEED, args.format)
    interval = None if args.once else args.every
    hooks = [make_retention_hook(store, clock)]
    streams = [
        stream_ingest(
            feed_df, store, args.checkpoint, interval, args.strict, upkeep=hooks
        )
    ]
    if args.dashboards:
        streams.append(start_refresh_stream(store, clock=clock))
    _await_termination(*streams)


def refresh(store: Store, _: Namespace) -> None:
    """Publish the watchlist and the live dashboards every 30 seconds until stopped."""
    _await_termination(start_refresh_stream(store))


def watchlist(store: Store, args: Namespace) -> None:
    """Publish and print the merchants with unusually high failure rates."""
    _show(
        dashboards.refresh_watchlist(store, args.as_of).orderBy(
            "z_score", ascending=False
        ),
        args,
    )


def dashboard(store: Store, args: Namespace) -> None:
    """Publish and print a dashboard."""
    _show(DASHBOARDS[args.name](store, args.as_of).orderBy("panel", "item"), args)


def sql(store: Store, args: Namespace) -> None:
    """Run a SQL statement against the tables and views."""
    _show(run_sql(store, args.statement, args.as_of), args)


def investigate(store: Store, args: Namespace) -> None:
    """Run a diagnostic analysis for an alert or a failed check."""
    _show(INVESTIGATIONS[args.name](store, instant(args.as_of)), args)


def verify(store: Store, args: Namespace) -> None:
    """Run all health checks and exit with status 1 if any fails."""
    limits = {"file_limit": args.file_limit, "max_watchlist": args.max_watchlist}
    report = verification.verify_platform(store, args.as_of, **limits).first()
    for name, value in report.asDict().items():
        print(f"{name:<16}{value}")
    leftovers(store, args)
    verification.require_healthy(report)


def partitions(store: Store, args: Namespace) -> None:
    """Print the monthly partitions of the event table and when each expires."""
    _show(partition_inventory(store, instant(args.as_of)), args)


def column_sizes(store: Store, args: Namespace) -> None:
    """Print the uncompressed and on-disk size of each column."""
    sizes_df = column_compression(store, store.tables())
    _show(sizes_df.orderBy("compressed_bytes", ascending=False), args)


def read_costs(store: Store, args: Namespace) -> None:
    """Run eight typical queries and print the files, rows and bytes that each scans."""
    queries = costs.everyday_queries(store, instant(args.as_of), args.merchant)
    _show(costs.read_costs(store, queries), args)


def compact(store: Store, args: Namespace) -> None:
    """Compact a table into fewer files. Rollups are also merged to one row per key."""
    print(
        f"compacted {len(compaction.compact_table(store, args.table, args.months))} partitions"
    )
    leftovers(store, args)


def expire(store: Store, args: Namespace) -> None:
    """Remove fully expired months from the raw events and the minute rollup."""
    for table, months in apply_retention(store, instant(args.as_of), args.days).items():
        print(f"{table}: removed {_format_months(months)}")
    leftovers(store, args)


def relayout(store: Store, args: Namespace) -> None:
    """Rewrite a table with a different partitioning or sort order."""
    compaction.relayout_table(store, args.table, args.grain, args.sort_by)


def repair(store: Store, args: Namespace) -> None:
    """Rebuild the months in which the daily rollup does not match the raw events."""
    print(f"rebuilt {_format_months(repair_rollup_drift(store, args.complete_from))}")


def back_up(store: Store, args: Namespace) -> None:
    """Copy all tables to a new named backup."""
    print(backup.snapshot_tables(store, args.backups, args.name).folder.path)


def restore(store: Store, args: Namespace) -> None:
    """Restore a backup into an empty store, or one of its tables under a new name."""
    backup_store = Store(store.spark, args.backup)
    if args.table:
        backup.restore_table(
            backup_store, args.table, store, args.name or f"{args.table}_restored"
        )
    else:
        backup.restore_store(backup_store, store.folder.path)


def drop(store: Store, args: Namespace) -> None:
    """Drop a table, such as a restored copy. The four core tables cannot be dropped."""
    drop_table(store, args.table)


def leftovers(store: Store, _: Namespace) -> None:
    """Print the disk space still used by files that earlier runs replaced or expired."""
    print(
        f"{store.retired_bytes():,} bytes are out of use; you may delete the {RETIRED} folders"
    )


def _await_termination(
    main_query: StreamingQuery, *other_queries: StreamingQuery
) -> None:
    """Block until ``main_query`` ends or a stop signal arrives, then stop all queries in order."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in STOP_SIGNALS
    }
    try:
        while not (stop_event.is_set() or main_query.awaitTermination(timeout=1)):
            pass
    finally:
        for query in (*other_queries, main_query):
            query.stop()
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _read(store: Store, path: str, schema: StructType, file_format: str) -> DataFrame:
    if file_format == "csv":
        return read_csv(store.spark, path, schema)
    return store.spark.read.load(path, file_format, schema)


def _show(df: DataFrame, args: Namespace) -> None:
    if args.csv:
        export_csv(df, args.csv)
    else:
        df.show(args.rows, truncate=False)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_months(text: str) -> list[date]:
    first, _, last = text.partition("..")
    months = month_range(
        *(date.fromisoformat(f"{month}-01") for month in (first, last or first))
    )
    if not months:
        raise ArgumentTypeError(f"{last} is before {first}")
    return months


def _format_months(months: Sequence[date]) -> str:
    return ", ".join(f"{month:%Y-%m}" for month in months) or "nothing"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    as_of_parser = ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="in UTC (default now)"
    )
    output_parser = ArgumentParser(add_help=False, parents=[as_of_parser])
    output_parser.add_argument(
        "--rows", type=int, default=100, help="rows to print (default 100)"
    )
    output_parser.add_argument(
        "--csv", metavar="FOLDER", help="write all rows there instead"
    )

    def add_command(
        name: str, run: Command, *parents: ArgumentParser, wait: str = "90"
    ) -> Callable[..., object]:
        sub = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        sub.add_argument("store", help="folder of the store")
        wait_help = "for another job to finish writing (default %(default)s)"
        sub.add_argument(
            "--wait",
            type=_parse_seconds,
            default=wait,
            metavar="SECONDS",
            help=wait_help,
        )
        return sub.add_argument

    months_kwargs = {"type": _parse_months, "metavar": "YYYY-MM[..YYYY-MM]"}
    format_kwargs = {"choices": ("parquet", "orc", "json", "csv"), "default": "parquet"}

    add_command("init", init)
    add = add_command("retention", retention)
    add("days", type=int)
    add(
        "--table",
        choices=[table.name for table in EXPIRING_TABLES],
        help="default both",
    )
    add = add_command("rollup", rollup)
    add("definition", type=Path, help="JSON file with the fields of a Rollup")
    add = add_command("backfill", load_history)
    add("history", help="path of the history export")
    add("merchants", help="path of the merchant export")
    add("--months", default=backfill.HISTORY_MONTHS, **months_kwargs)
    add("--format", **format_kwargs)
    add = add_command("merchants", load_merchants)
    add("merchants", help="path of the merchant export")
    add("--format", **format_kwargs)
    add = add_command("ingest", ingest, as_of_parser, wait="86400")
    add("feed", help="folder that feed files arrive in")
    add("checkpoint", help="shared folder for the stream's progress")
    add("--format", choices=("parquet", "orc", "json"), default="parquet")
    add(
        "--every",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between batches (default %(default)s)",
    )
    add("--once", action="store_true", help="take the files that are there, then stop")
    add(
        "--strict",
        action="store_true",
        help="stop at a bad row instead of quarantining it",
    )
    add(
        "--dashboards",
        action="store_true",
        help="also do the work of the refresh command",
    )

    add_command("refresh", refresh)
    add_command("watchlist", watchlist, output_parser)
    add = add_command("dashboard", dashboard, output_parser)
    add("name", choices=DASHBOARDS)
    add = add_command("sql", sql, output_parser)
    add("statement")
    add = add_command("investigate", investigate, output_parser)
    investigation_help = " ".join(
        f"{name}: {run.__doc__}" for name, run in INVESTIGATIONS.items()
    )
    add("name", choices=INVESTIGATIONS, help=investigation_help)
    add = add_command("verify", verify, as_of_parser)
    add(
        "--file-limit",
        type=int,
        default=MAX_DATA_FILES,
        help="event files (default %(default)s)",
    )
    add(
        "--max-watchlist",
        type=int,
        default=MAX_WATCHLIST_SIZE,
        help="entries (default %(default)s)",
    )
    add_command("partitions", partitions, output_parser)
    add_command("columns", column_sizes, output_parser)
    add = add_command("costs", read_costs, output_parser)
    add("merchant", help="the id whose hourly history is among the queries")

    add = add_command("compact", compact)
    add("table")
    add("--months", **months_kwargs)
    add = add_command("expire", expire, as_of_parser)
    add("--days", type=int, help="instead of the days saved with the tables")
    add = add_command("relayout", relayout)
    add("table")
    add("grain", choices=PARTITION_GRAINS)
    add("--sort-by", nargs="+", metavar="COLUMN")
    add = add_command("repair", repair)
    add(
        "complete_from",
        type=date.fromisoformat,
        help="first day with all of its raw events",
    )
    add = add_command("backup", back_up)
    add("backups", help="folder of the backups, outside the store")
    add("name")
    add = add_command("restore", restore)
    add("backup", help="folder of one backup")
    add("--table", help="restore only this table, beside the live ones")
    add("--name", help="its new name (default TABLE_restored)")
    add = add_command("drop", drop)
    add("table")
    add_command("leftovers", leftovers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    store = Store(spark or build_session(args.master), args.store, args.wait)
    try:
        if args.run not in (init, restore) and not store.tables():
            raise FileNotFoundError(
                f"there is no store in {args.store}; run init first"
            )
        args.run(store, args)
    except EXPECTED_ERRORS as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return 1
    return 0
