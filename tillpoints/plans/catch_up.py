"""Detect and fill each chain's missing days in a warehouse, using only the stored data."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, when

from tillpoints.analytics.history import point_sum_aggs
from tillpoints.functions.money import MILLI_TYPE, total
from tillpoints.operators.joins import stack
from tillpoints.operators.keys import CHAIN_DAY_KEY
from tillpoints.plans.close import load_fact, post_ledger
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.scope import ChainDay, Scope
from tillpoints.session import create_literal_df
from tillpoints.sources.tables import DailyTable, Warehouse

log = logging.getLogger(__name__)

CLOSED, NO_FEED = "closed", "no_feed"


def _find_nonempty_days(table: DailyTable) -> frozenset[ChainDay]:
    """Find chain-days with rows from file footers alone, as cleared days keep their directory."""
    return table.days_of(table.read()).chain_days


def get_calendar_chain_days(plan: ClosePlan) -> set[ChainDay]:
    """Return every calendar chain-day in the plan's scope."""
    chain_days = product(
        plan.scope.chain_codes, (row.day for row in plan.days.collect())
    )
    return {chain_day for chain_day in chain_days if plan.scope.covers(*chain_day)}


def find_gaps(plan: ClosePlan, ledger: DailyTable) -> dict[ChainDay, bool]:
    """Map each in-scope chain-day missing since the ledger's first day to whether it has sales."""
    closed_days = _find_nonempty_days(ledger)
    if not closed_days:
        return {}
    first_day = min(day for _, day in closed_days)
    gaps = {
        (chain_code, day)
        for chain_code, day in get_calendar_chain_days(plan) - closed_days
        if day >= first_day
    }
    days_with_sales = ledger.days_of(plan.over(Scope.of(gaps)).sales).chain_days
    return {gap: gap in days_with_sales for gap in sorted(gaps)}


def catch_up(plan: ClosePlan, warehouse: Warehouse) -> DataFrame:
    """Close all gaps from `find_gaps` that have sales in one pass, without rewriting closed days.

    Closed days missing from the fact table are also loaded, which recovers a run interrupted
    between the ledger and fact writes. Further reruns leave the stored rows unchanged.

    Returns:
        One row per gap with its ``status``, current ledger and fact row counts, and totals.
    """
    ledger, fact = warehouse.ledger, warehouse.fact
    ledger.finish_rewrite()
    gaps = find_gaps(plan, ledger)
    closable_gaps = [gap for gap, has_sales in gaps.items() if has_sales]
    log.info(
        "%d chain-days are not closed, of which %d have sales",
        len(gaps),
        len(closable_gaps),
    )
    if closable_gaps:
        post_ledger(plan.over(Scope.of(closable_gaps)), warehouse)
    if missing_fact_days := (
        _find_nonempty_days(ledger) & get_calendar_chain_days(plan)
    ) - _find_nonempty_days(fact):
        load_fact(plan.inputs, warehouse, Scope.of(missing_fact_days))

    statuses = [
        (*gap, CLOSED if has_sales else NO_FEED) for gap, has_sales in gaps.items()
    ]
    facts = fact.read_days(Scope.of(gaps)).withColumn("day", col("day_key"))
    combined_df = stack(
        create_literal_df(
            warehouse.spark, statuses, "chain_code string, day int, status string"
        ),
        ledger.read_days(Scope.of(gaps)),
        facts.select(*CHAIN_DAY_KEY, "day_key"),
    )
    return combined_df.groupBy(CHAIN_DAY_KEY).agg(
        when(bool_or(col("status") == CLOSED), CLOSED)
        .otherwise(NO_FEED)
        .alias("status"),
        count("entry_type").alias("ledger_rows"),
        count("day_key").alias("fact_rows"),
        *point_sum_aggs(),
        total("discount_net", MILLI_TYPE).alias("discount_net"),
    )
