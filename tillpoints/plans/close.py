"""Daily close pipeline: load the ledger and fact tables from both feeds and the control totals."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillpoints.operators import ledger, till
from tillpoints.operators.audit import Audit
from tillpoints.operators.joins import (
    can_broadcast_stores,
    lookup_stored,
    join_calendar,
    stack,
)
from tillpoints.operators.keys import CHAIN_DAY_KEY
from tillpoints.operators.partitions import limit_scan_partition_size
from tillpoints.plans.close_plan import ClosePlan, PublishingPlan, SharingPlan
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.scope import Scope
from tillpoints.session import caching, run_concurrently
from tillpoints.sources.inputs import Inputs
from tillpoints.sources.tables import Warehouse

log = logging.getLogger(__name__)

CLOSE_INPUTS = (
    "sales_lines",
    "pos_lines",
    "products",
    "stores",
    "calendar",
    "control_sales",
    "dim_day",
    "dim_store",
    "dim_product",
)


def close_days(
    inputs: Inputs,
    warehouse: Warehouse,
    chain: str | Iterable[str],
    first_day: int,
    last_day: int,
    *,
    programme: Programme = DEFAULT_PROGRAMME,
    append: bool = False,
) -> DataFrame:
    """Close one or more chains in a single pass over an inclusive range of calendar days.

    The run overwrites those chain-days in the ledger and fact tables, so it is idempotent.
    A calendar day no longer present in the feeds is cleared, which is why both ends of the range
    are required; days missing from the calendar are left untouched. With ``append``, entries are
    appended to the ledger instead. An unknown chain, an invalid date or an invalid input fails
    before anything is written.

    Returns:
        The run's audit totals, one row per chain.
    """
    if first_day is None or last_day is None:
        raise ValueError("a close needs a first and a last day")
    scope = programme.scope(chain, first_day, last_day)
    return run_close(ClosePlan(inputs, scope, programme), warehouse, append=append)


def run_close(
    plan: ClosePlan, warehouse: Warehouse, *, append: bool = False
) -> DataFrame:
    """Publish a plan to the ledger and fact tables, and return its audit totals."""
    post_ledger(plan, warehouse, append=append)
    load_fact(plan.inputs, warehouse, plan.scope)
    audit = warehouse.audit.read()
    for chain_totals in audit.collect():
        log.info("audit totals: %s", chain_totals.asDict())
    return audit


def post_ledger(plan: ClosePlan, warehouse: Warehouse, *, append: bool = False) -> None:
    """Write the intermediate tables, ledger entries and audit totals (first phase of a close)."""
    spark = warehouse.spark
    run_concurrently(spark, *(partial(plan.inputs.raw, name) for name in CLOSE_INPUTS))
    warehouse.ledger.finish_rewrite()

    log.info("storing the snapshot, accrual and redemption of %s", plan.scope)
    with limit_scan_partition_size(spark), caching() as materializer:
        plan = PublishingPlan(plan, materializer, warehouse)
        run_concurrently(
            spark,
            lambda: plan.snapshot,
            lambda: plan.accrual,
            lambda: plan.redemption,
            lambda: (plan.inactive_products, plan.control_totals),
        )

    log.info(
        "stored %s rows; posting %s to the ledger", plan.audit.row_counts(), plan.scope
    )
    if append:
        write_ledger = partial(warehouse.ledger.append, plan.ledger)
    else:
        write_ledger = partial(
            warehouse.ledger.replace_days, plan.ledger, plan.scope, plan.days
        )
    with limit_scan_partition_size(spark):
        run_concurrently(
            spark, write_ledger, partial(warehouse.audit.replace, plan.audit.totals())
        )


def dry_run_close(plan: ClosePlan) -> DataFrame:
    """Compute a close without publishing anything, and return its audit totals."""
    spark = plan.inputs.spark
    audit = Audit(spark, plan.scope.chain_codes)
    with limit_scan_partition_size(spark), caching() as materializer:
        plan = SharingPlan(plan, materializer)
        run_concurrently(
            spark,
            lambda: audit.tally("snapshot", till.deduplicate_scans(plan.scans)),
            lambda: audit.tally("accrual", plan.accrual),
            lambda: audit.tally("day_totals", plan.day_totals),
            lambda: audit.tally("redemption", plan.redemption),
        )
    return audit.totals()


def write_snapshot(plan: ClosePlan, warehouse: Warehouse) -> DataFrame:
    """Overwrite the till snapshot table from the plan, and return it."""
    warehouse.snapshot.replace(plan.snapshot)
    return warehouse.snapshot.read()


def write_accrual(plan: ClosePlan, warehouse: Warehouse) -> DataFrame:
    """Overwrite the accrual table from the plan, failing on null points, and return it."""
    warehouse.accrual.replace(ledger.require_not_null(plan.accrual, "points_accrued"))
    return warehouse.accrual.read()


def write_redemption(plan: ClosePlan, warehouse: Warehouse) -> DataFrame:
    """Overwrite the redemption table from the plan, and return it."""
    warehouse.redemption.replace(plan.redemption)
    return warehouse.redemption.read()


def load_fact(
    inputs: Inputs, warehouse: Warehouse, scope: Scope, entries: DataFrame | None = None
) -> None:
    """Overwrite the scope's calendar days in the fact table (second phase of a close).

    Rows come from the warehouse's ledger unless ``entries`` supplies an external one.
    For a case-insensitive programme, apply `Inputs.under` to the inputs first.
    """
    log.info("loading the fact for %s", scope)
    fact = warehouse.fact
    stores = inputs.clean("dim_store")
    calendar = inputs.raw("calendar")
    if entries is None:
        entries = warehouse.ledger.read_days(scope)
        # Broadcast lookups preserve the ledger's partitioning, so no shuffle is needed.
        fact = replace(fact, rebalance=not can_broadcast_stores(stores))
    scoped_entries = join_calendar(entries.filter(scope.row_filter()), calendar)
    lookup_fn = partial(lookup_stored, folders=() if fact.rebalance else CHAIN_DAY_KEY)
    fact_df = ledger.fact_rows(
        scoped_entries, stores, inputs.clean("dim_product"), lookup_fn
    )
    with limit_scan_partition_size(warehouse.spark):
        fact.replace_days(fact_df, scope, calendar)


def check_fact_counts(inputs: Inputs, warehouse: Warehouse, scope: Scope) -> None:
    """Raise if the fact and ledger row counts differ on any calendar day in scope."""
    entries = join_calendar(warehouse.ledger.read_days(scope), inputs.raw("calendar"))
    facts = warehouse.fact.read_days(scope).withColumnRenamed("day_key", "day")
    mismatched_df = (
        stack(
            entries.select(*CHAIN_DAY_KEY, lit(1).alias("surplus")),
            facts.select(*CHAIN_DAY_KEY, lit(-1).alias("surplus")),
        )
        .groupBy(CHAIN_DAY_KEY)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )
    chain_days = sorted(
        f"{row.chain_code}/{row.day}" for row in mismatched_df.collect()
    )
    if chain_days:
        raise RuntimeError(
            f"ledger and fact row counts differ on {', '.join(chain_days)}"
        )
