"""Resumable backfill that closes a long date range in chunks and checkpoints its progress."""

from __future__ import annotations

import logging
from functools import partial
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillpoints.functions.days import day_to_month
from tillpoints.functions.money import total
from tillpoints.operators.audit import COUNTS
from tillpoints.operators.joins import join_calendar, stack
from tillpoints.plans.close import check_fact_counts, load_fact, post_ledger
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.plans.late_rows import FEEDS
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.scope import Scope
from tillpoints.session import create_literal_df, run_concurrently
from tillpoints.sources.inputs import Inputs
from tillpoints.sources.schemas import AUDIT, INT, TEXT, schema_of
from tillpoints.sources.tables import DailyTable, Table, Warehouse

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = schema_of(chain_code=TEXT, first_day=INT, last_day=INT, target=TEXT)
TOTALS_SCHEMA = schema_of(
    first_day=INT, **{field.name: field.dataType for field in AUDIT}
)
TARGETS = ("ledger", "fact")

# (chain code, first day, last day, target table)
Step = tuple[str, int, int, str]


def _group_concurrent_steps(steps: list[Step]) -> list[list[Step]]:
    """Group steps in order, pairing each fact write with the ledger write that follows it."""
    groups: list[list[Step]] = []
    for step in steps:
        if groups and (groups[-1][-1][-1], step[-1]) == ("fact", "ledger"):
            groups[-1].append(step)
        else:
            groups.append([step])
    return groups


class Backfill:
    """Close a date range in chunks of one chain and at most ``days_per_piece`` calendar days.

    Each chunk has two steps: a ledger write and a fact write. Steps are checkpointed on completion
    and overwrite their own days on retry, so an interruption never loses or duplicates rows.
    Progress and per-chunk audit totals are stored under ``name``; a new name reprocesses the same
    days from scratch. A chunk's fact load runs concurrently with the next chunk's ledger write,
    since they write to different tables and share no chain-day.
    """

    def __init__(
        self,
        name: str,
        inputs: Inputs,
        warehouse: Warehouse,
        scope: Scope,
        days_per_piece: int = 31,
        programme: Programme = DEFAULT_PROGRAMME,
    ) -> None:
        if days_per_piece < 1:
            raise ValueError("days_per_piece must be at least 1")
        if scope.chain_days is not None:
            raise ValueError("a backfill takes a range of days, not a list of them")
        self.inputs = inputs.under(programme)
        self.warehouse = warehouse
        self.scope = scope
        self.days_per_piece = days_per_piece
        self.programme = programme
        spark, folder = warehouse.spark, warehouse.folder
        self.progress = Table(spark, f"{folder}/backfills/{name}", PROGRESS_SCHEMA)
        self.totals = DailyTable(
            spark, f"{folder}/backfill_totals/{name}", TOTALS_SCHEMA, "first_day"
        )

    def pieces(self) -> list[tuple[int, int]]:
        """Return the first and last calendar day of each chunk, in order."""
        days = self._calendar_days()
        chunk_size = self.days_per_piece
        return [
            (days[i], days[i : i + chunk_size][-1])
            for i in range(0, len(days), chunk_size)
        ]

    def pending(self) -> list[Step]:
        """Return the steps not yet recorded in the progress table, in execution order."""
        steps = [
            (chain_code, *chunk, target)
            for chunk in self.pieces()
            for chain_code in self.scope.chain_codes
            for target in TARGETS
        ]
        completed = {tuple(row) for row in self.progress.read().collect()}
        return [step for step in steps if step not in completed]

    def run(self, max_steps: int | None = None) -> list[Step]:
        """Run and return the pending steps, optionally capped at ``max_steps`` to limit runtime."""
        spark = self.inputs.spark
        steps = self.pending()[:max_steps]
        progress_lock = Lock()

        def run_step(step: Step) -> None:
            self._take(*step)
            with progress_lock:
                self.progress.append(
                    create_literal_df(spark, [step], PROGRESS_SCHEMA.simpleString())
                )
            log.info("backfill step %s is done", step)

        for group in _group_concurrent_steps(steps):
            run_concurrently(spark, *(partial(run_step, step) for step in group))
        return steps

    def redo(self, chain_code: str, day: int) -> None:
        """Reprocess the chain's chunk containing ``day``, overwriting its rows and audit totals."""
        matching_chunks = [
            chunk for chunk in self.pieces() if chunk[0] <= day <= chunk[1]
        ]
        if not matching_chunks or chain_code not in self.scope.chain_codes:
            raise ValueError(f"{chain_code}/{day} is in no piece of this backfill")
        for target in TARGETS:
            self._take(chain_code, *matching_chunks[0], target)

    def sign_off(self) -> DataFrame:
        """Return audit totals per chunk so far, plus a per-chain rollup with null ``first_day``."""
        chunk_totals = self.totals.read()
        sum_exprs = [
            (total(name) if name in COUNTS else F.sum(name).cast(dtype)).alias(name)
            for name, dtype in chunk_totals.drop("chain_code", "first_day").dtypes
        ]
        chains = create_literal_df(
            self.inputs.spark, zip(self.scope.chain_codes), "chain_code string"
        )
        combined_df = stack(chunk_totals, chunk_totals.drop("first_day"), chains)
        return combined_df.groupBy("chain_code", "first_day").agg(*sum_exprs)

    def _calendar_days(self) -> list[int]:
        calendar = ClosePlan(self.inputs, self.scope, self.programme).days
        return sorted(row.day for row in calendar.collect())

    def _take(
        self, chain_code: str, first_day: int, last_day: int, target: str
    ) -> None:
        chunk_scope = Scope((chain_code,), first_day, last_day)
        if target == "ledger":
            post_ledger(
                ClosePlan(self.inputs, chunk_scope, self.programme), self.warehouse
            )
            audit = self.warehouse.audit.read()
            self.totals.overwrite_days(audit.withColumn("first_day", lit(first_day)))
        else:
            load_fact(self.inputs, self.warehouse, chunk_scope)
            check_fact_counts(self.inputs, self.warehouse, chunk_scope)


class MonthlyBackfill(Backfill):
    """A backfill with one chunk per month in which either feed has rows on a calendar day."""

    def pieces(self) -> list[tuple[int, int]]:
        plan = ClosePlan(self.inputs, self.scope, self.programme)
        feed_days = stack(*(self.inputs.raw(feed).select("day") for feed in FEEDS))
        trading_days = join_calendar(
            feed_days.filter(self.scope.day_filter()), plan.days
        )
        months = {
            month
            for (month,) in trading_days.select(day_to_month("day"))
            .distinct()
            .collect()
        }
        by_month = (
            list(days) for _, days in groupby(self._calendar_days(), lambda d: d // 100)
        )
        return [(days[0], days[-1]) for days in by_month if days[0] // 100 in months]
