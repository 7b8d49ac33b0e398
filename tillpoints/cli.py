"""Close, repair, validate, stream and report on a loyalty programme's ledger."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tillpoints.catalog import QUERIES
from tillpoints.plans import close, erasure, late_rows, month_end, repair
from tillpoints.plans.backfill import Backfill, MonthlyBackfill
from tillpoints.plans.catch_up import catch_up
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.plans.line_store import LineStore
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.quality.validation import FeedTables, validate_pos, validate_sales
from tillpoints.scope import Scope
from tillpoints.session import build_session
from tillpoints.sources import files, schemas
from tillpoints.sources.inputs import Inputs, MissingSourceError, Source
from tillpoints.sources.intake import Intake
from tillpoints.sources.store_feed import StoreFeed
from tillpoints.sources.tables import Warehouse
from tillpoints.streaming import ledger_jobs, sales_jobs, till_jobs

log = logging.getLogger(__name__)

STREAMS = {
    "snapshot": till_jobs.SnapshotStream,
    "hourly-redemptions": till_jobs.HourlyRedemptionsStream,
    "cashier-sessions": till_jobs.CashierSessionsStream,
    "ticket-points": sales_jobs.TicketPointsStream,
    "accrual": sales_jobs.AccrualStream,
    "redemption-match": sales_jobs.RedemptionMatchStream,
    "balances": ledger_jobs.BalancesStream,
    "fact": ledger_jobs.FactStream,
}


def _load_json_file(path: str, factory: Callable[[Any], Any]) -> Any:
    try:
        return factory(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(f"{path}: {error}") from error


def _load_programme(path: str) -> Programme:
    return _load_json_file(path, Programme.from_settings)


def _load_sources(path: str) -> dict[str, Source]:
    return _load_json_file(
        path, lambda config: {name: Source(**config[name]) for name in config}
    )


def _build_inputs(args: Namespace) -> Inputs:
    if args.inputs is None:
        return Inputs(args.spark, args.sources, programme=args.programme)
    folder_inputs = Inputs.from_folder(args.spark, args.inputs)
    return folder_inputs.replacing(**args.sources).under(args.programme)


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(args.spark, args.warehouse, args.fact)


def _require_warehouse(args: Namespace) -> Warehouse:
    """Return the warehouse, raising if it has no ledger so a mistyped path is not read as empty."""
    warehouse = _warehouse(args)
    if not files.exists(args.spark, warehouse.ledger.path):
        raise MissingSourceError(f"there is no ledger in {args.warehouse}")
    return warehouse


def _build_scope(args: Namespace) -> Scope:
    return args.programme.scope(args.chain, args.first_day, args.last_day)


def _close(args: Namespace) -> DataFrame:
    """Close days, write them to the ledger and fact table, and show the audit totals."""
    scope_args = (args.chain, args.first_day, args.last_day)
    options = {"programme": args.programme, "append": args.append}
    return close.close_days(
        _build_inputs(args), _warehouse(args), *scope_args, **options
    )


def _backfill(args: Namespace) -> DataFrame:
    """Backfill a date range in chunks and show their totals; rerun to resume."""
    backfill = (MonthlyBackfill if args.monthly else Backfill)(
        args.name,
        _build_inputs(args),
        _warehouse(args),
        _build_scope(args),
        args.piece_days,
        args.programme,
    )
    backfill.run(args.max_steps)
    return backfill.sign_off().orderBy("chain_code", "first_day")


def _catch_up(args: Namespace) -> DataFrame:
    """Close the chain-days missing from the ledger, and show them along with any lacking a feed."""
    plan = ClosePlan(
        _build_inputs(args),
        args.programme.scope(last_day=args.last_day),
        args.programme,
    )
    return catch_up(plan, _require_warehouse(args)).orderBy(
        "status", "chain_code", "day"
    )


def _reload_late(args: Namespace) -> DataFrame:
    """Reprocess the days affected by late-arriving feed rows loaded since a given time."""
    warehouse = _require_warehouse(args)
    return late_rows.reload_late_days(
        _build_inputs(args), warehouse, args.since, args.programme
    )


def _load_fact(args: Namespace) -> None:
    """Reload days of the fact table from the stored ledger, e.g. after a dimension change."""
    load_args = (_build_inputs(args), _require_warehouse(args), _build_scope(args))
    close.load_fact(*load_args)
    close.check_fact_counts(*load_args)


def _store_lines(args: Namespace) -> None:
    """Write ticket lines and till scans to buckets, so they can be updated without a shuffle."""
    inputs = (
        late_rows.as_of(_build_inputs(args), args.as_of)
        if args.as_of
        else _build_inputs(args)
    )
    LineStore.create(
        ClosePlan(inputs, _build_scope(args), args.programme), args.folder, args.buckets
    )


def _add_scans(args: Namespace) -> DataFrame:
    """Add the scans loaded since a given time to the stored lines, and show the changed lines."""
    line_store = LineStore.open(args.spark, args.folder, args.programme)
    scans = ClosePlan(_build_inputs(args), _build_scope(args), args.programme).scans
    line_store.add_scans(scans.filter(late_rows.is_late(args.since)), args.batch)
    return line_store.changes(args.batch)


def _repair(args: Namespace) -> DataFrame:
    """Remove duplicate loads from ledger days appended more than once; run load-fact afterwards."""
    return repair.repair_double_loads(_require_warehouse(args).ledger).filter(
        "load_count > 1"
    )


def _repair_fact(args: Namespace) -> DataFrame:
    """Reload and show the days on which the fact table differs from the ledger."""
    drift = repair.repair_fact(_build_inputs(args), _require_warehouse(args))
    return drift.filter("missing_rows > 0 OR surplus_rows > 0")


def _month_end(args: Namespace) -> DataFrame:
    """Repair the ledger, close its missing days, and show each chain's monthly summary."""
    plan = ClosePlan(
        _build_inputs(args),
        args.programme.scope(last_day=args.last_day),
        args.programme,
    )
    return month_end.close_month_end(plan, _require_warehouse(args)).orderBy(
        "chain_code", "month"
    )


def _erase(args: Namespace) -> None:
    """Permanently erase the IDs of members who have been inactive for the retention period."""
    rewritten = erasure.erase_absent_members(
        _require_warehouse(args).ledger, args.retention_days
    )
    log.info("rewrote %d chain-days", len(rewritten.chain_days))


def _take_in(args: Namespace) -> DataFrame:
    """Ingest an input's CSV or JSON files and quarantine malformed records."""
    records = _build_inputs(args).place(args.name).records(args.spark, args.name)
    intake = Intake(args.spark, args.folder, args.name)
    intake.take_in(records, args.delivery, args.max_bad_share)
    summary = intake.summary()
    return summary.filter(summary.delivery == args.delivery).orderBy("file", "status")


def _file_by_store(args: Namespace) -> None:
    """Append the till feed partitioned by store, so a close reads only its own chains' stores."""
    StoreFeed(args.spark, args.folder).append(
        _build_inputs(args).raw("pos_lines"), args.daily
    )


def _validate(args: Namespace) -> DataFrame:
    """Split a feed into accepted and quarantined rows."""
    inputs = _build_inputs(args)
    feed = inputs.raw(args.feed)
    calendar = inputs.raw("calendar")
    target = FeedTables(args.spark, args.folder, args.feed)
    if args.feed == "sales_lines":
        validate_sales(feed, inputs.raw("products"), calendar, target, args.programme)
    else:
        validate_pos(feed, inputs.raw("stores"), calendar, target, args.programme)
    return target.summary().orderBy("day", "status")


def _stream(args: Namespace) -> DataFrame:
    """Update a streaming table from the files in the landing folder, once or continuously."""
    job = STREAMS[args.job](_build_inputs(args), args.folder, args.programme)
    if args.every:
        job.start(
            args.landing, args.max_files, processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(args.landing, args.max_files)
    return job.result()


def _query(args: Namespace) -> DataFrame:
    """Run a built-in query, optionally filtered by chain and date range."""
    inputs = _build_inputs(args)
    scope = _build_scope(args)
    if args.warehouse:
        inputs = inputs.replacing(
            ledger_history=_require_warehouse(args).ledger.read_days(scope)
        )
    if args.chain or args.first_day or args.last_day:
        inputs = inputs.within(scope, any_chain=not args.chain)
    return QUERIES[args.name](args.spark, ClosePlan(inputs, scope, args.programme))


def _build_days_parser(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--chain", action="append", required=required, help="chain name; may repeat"
    )
    parser.add_argument(
        "--from", dest="first_day", type=int, required=required, metavar="YYYYMMDD"
    )
    parser.add_argument(
        "--to", dest="last_day", type=int, required=required, metavar="YYYYMMDD"
    )
    return parser


def _build_parser() -> ArgumentParser:
    input_opts = ArgumentParser(add_help=False)
    input_opts.add_argument(
        "--inputs", help="folder that holds the inputs as <name>.parquet"
    )
    input_opts.add_argument(
        "--sources",
        type=_load_sources,
        default={},
        help="JSON file of inputs kept elsewhere",
    )
    input_opts.add_argument(
        "--programme",
        type=_load_programme,
        default=DEFAULT_PROGRAMME,
        help="JSON file of rules",
    )
    warehouse_opts = ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the ledger and the fact"
    )
    fact_group = warehouse_opts.add_mutually_exclusive_group()
    fact_group.add_argument(
        "--fact-folder", dest="fact", type=Source, help="keep the fact here"
    )
    fact_group.add_argument(
        "--fact-table",
        dest="fact",
        type=partial(Source, format="table"),
        help="or in this table",
    )
    scope_opts = _build_days_parser(required=True)
    optional_scope_opts = _build_days_parser(required=False)

    parser = ArgumentParser(prog="tillpoints", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.add_argument(
            "--out", help="new folder for the result, instead of showing its start"
        )
        subparser.set_defaults(run=handler)
        return subparser

    close_cmd = add_command("close", _close, input_opts, warehouse_opts, scope_opts)
    close_cmd.add_argument(
        "--append", action="store_true", help="keep the days' stored entries"
    )

    backfill_cmd = add_command(
        "backfill", _backfill, input_opts, warehouse_opts, scope_opts
    )
    backfill_cmd.add_argument(
        "--name", required=True, help="name under which progress is stored"
    )
    backfill_cmd.add_argument(
        "--piece-days", type=int, default=31, help="calendar days per piece"
    )
    backfill_cmd.add_argument(
        "--monthly", action="store_true", help="one piece per month with rows"
    )
    backfill_cmd.add_argument(
        "--max-steps", type=int, help="stop after this many writes"
    )

    reload_cmd = add_command("reload-late", _reload_late, input_opts, warehouse_opts)
    reload_cmd.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="shop time"
    )

    lines_cmd = add_command(
        "store-lines", _store_lines, input_opts, optional_scope_opts
    )
    lines_cmd.add_argument(
        "--folder", required=True, help="new folder for the lines and scans"
    )
    lines_cmd.add_argument(
        "--as-of", type=datetime.fromisoformat, help="leave out rows loaded since"
    )
    lines_cmd.add_argument(
        "--buckets", type=int, help="by default, from the size of the sales feed"
    )

    scans_cmd = add_command("add-scans", _add_scans, input_opts, optional_scope_opts)
    scans_cmd.add_argument("--folder", required=True, help="folder of the stored lines")
    scans_cmd.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="shop time"
    )
    scans_cmd.add_argument(
        "--batch", type=int, required=True, help="number above all earlier ones"
    )

    add_command("load-fact", _load_fact, input_opts, warehouse_opts, scope_opts)
    add_command("repair", _repair, warehouse_opts)
    add_command("repair-fact", _repair_fact, input_opts, warehouse_opts)

    for name, handler in ("catch-up", _catch_up), ("month-end", _month_end):
        cmd = add_command(name, handler, input_opts, warehouse_opts)
        cmd.add_argument(
            "--to", dest="last_day", type=int, required=True, metavar="YYYYMMDD"
        )

    erase_cmd = add_command("erase", _erase, warehouse_opts)
    erase_cmd.add_argument(
        "--retention-days", type=int, required=True, help="days without an entry"
    )

    ingest_cmd = add_command("take-in", _take_in, input_opts)
    ingest_cmd.add_argument(
        "name", choices=schemas.INPUTS, metavar="INPUT", help="one of: %(choices)s"
    )
    ingest_cmd.add_argument(
        "--folder", required=True, help="folder that keeps the deliveries"
    )
    ingest_cmd.add_argument(
        "--delivery", required=True, help="name under which these files count"
    )
    ingest_cmd.add_argument(
        "--max-bad-share", type=float, default=1.0, help="refuse them beyond this"
    )

    partition_cmd = add_command("file-by-store", _file_by_store, input_opts)
    partition_cmd.add_argument(
        "--folder", required=True, help="folder that keeps the till feed"
    )
    partition_cmd.add_argument(
        "--daily", action="store_true", help="give each day folders of its own"
    )

    validate_cmd = add_command("validate", _validate, input_opts)
    validate_cmd.add_argument("feed", choices=late_rows.FEEDS)
    validate_cmd.add_argument(
        "--folder", required=True, help="folder of the two resulting tables"
    )

    stream_cmd = add_command("stream", _stream, input_opts)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "--landing", required=True, help="folder with a subfolder per feed"
    )
    stream_cmd.add_argument(
        "--folder", required=True, help="folder for its tables and progress"
    )
    stream_cmd.add_argument(
        "--max-files", type=int, help="most files of a feed in one batch"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query_cmd = add_command("query", _query, input_opts, optional_scope_opts)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "--warehouse", help="report on this ledger instead of ledger_history"
    )
    query_cmd.set_defaults(fact=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with status 2 on invalid arguments or inputs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillpoints").setLevel(logging.INFO)
    args.spark = build_session()
    try:
        result = args.run(args)
    except (ValueError, MissingSourceError) as error:
        parser.exit(2, f"tillpoints: {error}\n")
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)
