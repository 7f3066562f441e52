"""Load call-centre feeds into a warehouse, validate them and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ringledger.audits.load_report import build_load_report
from ringledger.estimates.sketches import DAILY_CALLERS
from ringledger.plans import backfill, queue_load, trust
from ringledger.plans.refresh import CENTRE_KPIS
from ringledger.plans.repair import repair_history
from ringledger.plans.setup import set_up, update_settings
from ringledger.plans.validation import validate
from ringledger.registry import QUERIES
from ringledger.runtime import build_session
from ringledger.sources import landed
from ringledger.streaming import boards, collector, consumed, pages, queues, sessions
from ringledger.streaming.batches import Inbox
from ringledger.warehouse import Warehouse

# Maps each streaming job to its checkpoint name and start function.
STREAMS = {
    "collector": ("collector", collector.start_collector),
    "calls": ("call_load", pages.start_call_load),
    "stats": ("stats_load", partial(queues.start_queue_load, load=queue_load.STATS)),
    "splits": ("splits_load", partial(queues.start_queue_load, load=queue_load.SPLITS)),
    "fetch-progress": ("fetch_progress", pages.start_fetch_progress),
    "hourly-kpis": ("hourly_kpis", boards.start_hourly_kpis),
    "abandon-alerts": ("abandon_alerts", boards.start_abandon_alerts),
    "reconciliation": ("reconciliation", boards.start_reconciliation),
    "redial-sessions": ("redial_sessions", sessions.start_redial_sessions),
}

# The exit status when a date couldn't be loaded. A failed validation is a result and exits with 0.
EXIT_FETCH_FAILED = 3


def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables, the trust status row and, optionally, a catalog database of KPI views."""
    source = args.source and Warehouse(warehouse.spark, args.source).snapshot()
    set_up(warehouse, source, args.database)


def _settings(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the lists of tracked numbers and queues."""
    update_settings(warehouse, Warehouse(warehouse.spark, args.source).snapshot())


def _import_responses(warehouse: Warehouse, args: Namespace) -> None:
    """Import responses that were landed as Parquet tables elsewhere."""
    source = Warehouse(warehouse.spark, args.source).snapshot()
    with warehouse.transaction("import responses") as txn:
        landed.store_responses(txn, landed.union_feed_responses(source))


def _bootstrap_queues(warehouse: Warehouse, args: Namespace) -> None:
    """Label the landed queue lists and merge them into the queue directory."""
    with warehouse.transaction("load queues") as txn:
        queue_load.DIRECTORY.run(txn)


def _daily(warehouse: Warehouse, args: Namespace) -> int:
    """Load and validate one date (default: yesterday)."""
    return _print_outcomes(backfill.run_daily(warehouse, args.date))


def _backfill(warehouse: Warehouse, args: Namespace) -> int:
    """Load and validate a date range (default: all landed dates)."""
    return _print_outcomes(backfill.backfill(warehouse, *args.dates))


def _resume(warehouse: Warehouse, args: Namespace) -> None:
    """Resume an interrupted daily run or backfill."""
    backfill.resume(warehouse)


def _validate(warehouse: Warehouse, args: Namespace) -> None:
    """Revalidate the given dates (default: all stored dates)."""
    with warehouse.transaction("validate") as txn:
        n_blocking = validate(txn, args.dates or None)
    print(f"days that block trust: {n_blocking}")


def _load_report(warehouse: Warehouse, args: Namespace) -> None:
    """Show what each source sent for one date (default: yesterday), failures first."""
    build_load_report(warehouse, args.date).orderBy("status", "feed", "source_id").show(
        args.rows
    )


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Normalize number formats, deduplicate calls, correct queue labels and revalidate all dates."""
    repair_history(warehouse).filter("old_status <> new_status").orderBy(
        "call_date"
    ).show(args.rows)


def _sign_off(warehouse: Warehouse, args: Namespace) -> None:
    """Record an approver's sign-off for validated dates."""
    with warehouse.transaction("sign off") as txn:
        trust.sign_off(
            txn, args.dates, args.role, args.approver, args.decision, args.note
        )


def _release(warehouse: Warehouse, args: Namespace) -> None:
    """Unblock the trust status if a new week has been signed off."""
    with warehouse.transaction("release trust") as txn:
        trust.release_after_signoff(txn)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the stored daily summaries."""
    for summary in (CENTRE_KPIS, DAILY_CALLERS):
        summary.refresh(warehouse)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job over a landing folder."""
    _, start_stream = STREAMS[args.job]
    start_stream(
        Inbox(args.landing, warehouse, args.every, args.max_files)
    ).awaitTermination()


def _consumed(warehouse: Warehouse, args: Namespace) -> None:
    """List the landed files that all the given streaming jobs have consumed."""
    checkpoint_names = [STREAMS[job][0] for job in args.jobs]
    for file in consumed.list_consumed_files(
        Inbox(args.landing, warehouse), *checkpoint_names
    ).toLocalIterator():
        print(file.uri)


def _forget(warehouse: Warehouse, args: Namespace) -> None:
    """Reset a stopped streaming job's checkpoint after its consumed files have been archived."""
    checkpoint_name, _ = STREAMS[args.job]
    consumed.reset_checkpoint(Inbox(args.landing, warehouse), checkpoint_name)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named query, and show its first rows or write the full result."""
    query = QUERIES[args.name]
    date_kwargs = {"days": args.dates} if args.dates else {}
    if date_kwargs and "days" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no dates")
    result = query(warehouse.spark, warehouse.root.path, **date_kwargs)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=60)


def _retired(warehouse: Warehouse, args: Namespace) -> None:
    """List the data folders that recent versions no longer reference."""
    for folder in warehouse.history.retired_folders(args.keep_versions):
        print(folder)


def _print_outcomes(outcomes: DataFrame) -> int:
    rows = outcomes.collect()
    for row in rows:
        print(
            *filter(None, (row.call_date, row.outcome, row.drift_status, row.evidence))
        )
    if not rows:
        print("no call pages have landed")
    return 0 if {row.outcome for row in rows} == {"loaded"} else EXIT_FETCH_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    date_options = {"type": date.fromisoformat}
    landing_options = {"required": True, "help": "the folder in which files land"}
    source_help = "a folder of <table>.parquet exports, or another warehouse"

    add_arg = add_command("setup", _setup)
    add_arg("--source", help=f"take over the rows of {source_help}")
    add_arg("--database", help="the catalog database to create and keep current")
    add_command("settings", _settings)("--source", required=True, help=source_help)
    add_command("import-responses", _import_responses)(
        "--source", required=True, help=source_help
    )
    add_command("bootstrap-queues", _bootstrap_queues)
    add_command("daily", _daily)("date", nargs="?", **date_options)
    add_arg = add_command("backfill", _backfill)
    add_arg("--dates", nargs=2, default=(), metavar=("FIRST", "LAST"), **date_options)
    add_command("resume", _resume)
    add_command("validate", _validate)("dates", nargs="*", **date_options)
    add_arg = add_command("load-report", _load_report)
    add_arg("date", nargs="?", **date_options)
    add_arg("--rows", type=int, default=20, help="how many requests to show")
    add_command("repair", _repair)(
        "--rows", type=int, default=20, help="how many new verdicts to show"
    )
    add_arg = add_command("sign-off", _sign_off)
    add_arg("dates", nargs="+", **date_options)
    add_arg("--role", required=True, choices=trust.ROLES)
    add_arg("--approver", required=True)
    add_arg("--decision", choices=("pass", "fail"))
    add_arg("--note", help="an explanation for the ledger")
    add_command("release", _release)
    add_command("refresh", _refresh)
    add_arg = add_command("stream", _stream)
    add_arg("job", choices=STREAMS)
    add_arg("--landing", **landing_options)
    add_arg(
        "--every", help='keep running and look for files this often, such as "1 minute"'
    )
    add_arg("--max-files", type=int, help="the most files per micro-batch")
    add_arg = add_command("consumed", _consumed)
    add_arg("jobs", nargs="+", choices=STREAMS)
    add_arg("--landing", **landing_options)
    add_arg = add_command("forget", _forget)
    add_arg("job", choices=STREAMS)
    add_arg("--landing", **landing_options)
    add_arg = add_command("query", _query)
    add_arg("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s")
    add_arg(
        "--dates",
        nargs="+",
        help="only these dates, for queries that take any",
        **date_options,
    )
    add_arg("--output", help="a new folder for the whole result")
    add_arg("--format", default="parquet", choices=("parquet", "csv", "json", "orc"))
    add_arg(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
    add_command("retired", _retired)("--keep-versions", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.run(Warehouse(build_session(), args.warehouse), args) or 0
