"""Entry points for the close, its tables and maintenance jobs, run on Parquet inputs or a plan.

An input directory is processed for all chains over the full calendar. Functions that write tables
use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillpoints.functions.days import date_to_day, day_to_month
from tillpoints.functions.money import MILLI_TYPE, MONEY_TYPE
from tillpoints.operators import diagnostics, reconcile, redemption
from tillpoints.operators.joins import stack
from tillpoints.operators.keys import CHAIN_DAY_KEY, TICKET_LINE_COLUMNS
from tillpoints.plans import close, late_rows
from tillpoints.plans.backfill import Backfill, MonthlyBackfill
from tillpoints.plans.balances import MonthlyBalanceStore
from tillpoints.plans.catch_up import get_calendar_chain_days, catch_up
from tillpoints.plans.close_plan import ClosePlan, PlanSource
from tillpoints.plans.dimensions import add_missing_products
from tillpoints.plans.erasure import erase_absent_members
from tillpoints.plans.line_store import LineStore
from tillpoints.plans.month_end import close_month_end
from tillpoints.plans.repair import repair_double_loads
from tillpoints.plans.trace import trace_tickets
from tillpoints.scope import Scope
from tillpoints.session import (
    create_literal_df,
    materialize,
    new_temp_path,
    run_concurrently,
)
from tillpoints.sources import schemas
from tillpoints.sources.store_feed import StoreFeed
from tillpoints.sources.tables import Table, Warehouse


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def loyalty_day_close(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Run the full close against an empty warehouse and return the ledger table."""
    plan = ClosePlan.of(spark, data)
    warehouse = _new_warehouse(spark)
    close.close_days(
        plan.inputs, warehouse, *plan.chains_and_days(), programme=plan.programme
    )
    return warehouse.ledger.read()


def pos_snapshot(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write the cleaned POS feed, with reconstructed ticket IDs and redemption evidence."""
    return close.write_snapshot(ClosePlan.of(spark, data), _new_warehouse(spark))


def chain_till_traffic(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Partition the POS feed by store and aggregate each chain's scans using partition pruning."""
    plan = ClosePlan.of(spark, data)
    feed = StoreFeed(spark, new_temp_path(spark, "tills"))
    feed.append(plan.inputs.raw("pos_lines"))
    inputs = plan.inputs.replacing(pos_lines=feed.read())
    scopes = (
        replace(plan.scope, chain_codes=(code,)) for code in plan.scope.chain_codes
    )
    scans = stack(*(ClosePlan(inputs, scope, plan.programme).scans for scope in scopes))
    return diagnostics.till_traffic(scans)


def points_accrual(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write the points accrued per ticket and product."""
    accrual_df = close.write_accrual(ClosePlan.of(spark, data), _new_warehouse(spark))
    return accrual_df.drop("line_count")


def points_redemption(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write the confirmed redemptions, with discounts scaled to the control totals."""
    return close.write_redemption(ClosePlan.of(spark, data), _new_warehouse(spark))


def strict_evidence_redemption(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Compute redemptions, requiring POS evidence of the loyalty promotion or spent points."""
    plan = ClosePlan.of(spark, data)
    strict_programme = replace(plan.programme, require_till_evidence=True)
    return ClosePlan(plan.inputs, plan.scope, strict_programme).redemption


def ledger_append(
    spark: SparkSession,
    data: PlanSource,
    rerun: tuple[str, int, int] = ("BETA", 20240228, 20240312),
) -> DataFrame:
    """Append each chain's close and a rerun to the ledger history, and return daily totals.

    Appends never modify existing rows, so the rerun days are loaded twice.
    """
    plan = ClosePlan.of(spark, data)
    inputs = plan.inputs
    ledger = _new_warehouse(spark).ledger
    ledger.append(inputs.raw("ledger_history"))

    def build_entries(scope: Scope) -> DataFrame:
        return ClosePlan(inputs, scope, plan.programme).ledger

    scopes = [
        replace(plan.scope, chain_codes=(code,)) for code in plan.scope.chain_codes
    ]
    scopes.append(plan.programme.scope(*rerun))
    # Build the entries concurrently but append sequentially: tables don't support concurrent writes.
    for entries in run_concurrently(
        spark, *(partial(build_entries, scope) for scope in scopes)
    ):
        ledger.append(entries)
    return (
        ledger.read()
        .groupBy(*CHAIN_DAY_KEY, "entry_type")
        .agg(
            count("*").alias("row_count"),
            F.sum("net").cast(MONEY_TYPE).alias("net"),
            F.sum("discount_net").cast(MILLI_TYPE).alias("discount_net"),
            F.sum("points_redeemed").alias("points_redeemed"),
            F.sum("points_accrued").cast(MILLI_TYPE).alias("points_accrued"),
        )
    )


def fact_load(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Load the warehouse fact table from the ledger history and return its contents."""
    plan = ClosePlan.of(spark, data)
    warehouse = _new_warehouse(spark)
    close.load_fact(
        plan.inputs, warehouse, plan.scope, plan.inputs.raw("ledger_history")
    )
    return warehouse.fact.read()


def late_rows_reload(
    spark: SparkSession, data: PlanSource, cutoff: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Close as of ``cutoff``, reprocess days with late-arriving rows, and report the changes."""
    plan = ClosePlan.of(spark, data)
    warehouse = _new_warehouse(spark)
    on_time_plan = ClosePlan(
        late_rows.as_of(plan.inputs, cutoff), plan.scope, plan.programme
    )
    close.run_close(on_time_plan, warehouse)
    return late_rows.reload_late_days(plan.inputs, warehouse, cutoff, plan.programme)


def close_restart(
    spark: SparkSession, data: PlanSource, days_per_piece: int = 731
) -> DataFrame:
    """Interrupt and resume a backfill, then return the fact table.

    The first run stops between the second chunk's ledger write and its fact write. The second run
    resumes from persisted state alone and completes the backfill.
    """
    plan = ClosePlan.of(spark, data)
    warehouse_path = new_temp_path(spark, "warehouse")
    for max_steps in (3, None):
        warehouse = Warehouse(spark, warehouse_path)
        backfill = Backfill(
            "all", plan.inputs, warehouse, plan.scope, days_per_piece, plan.programme
        )
        backfill.run(max_steps)
    return warehouse.fact.read()


def close_catch_up(
    spark: SparkSession,
    data: PlanSource,
    earlier: tuple[tuple[str, int, int], ...] = (
        ("ALPHA", 20240201, 20240320),
        ("BETA", 20240201, 20240210),
        ("BETA", 20240215, 20240229),
    ),
    last_day: int = 20240331,
) -> DataFrame:
    """Load the ledger history and run the ``earlier`` closes, then backfill and report the gaps."""
    plan = ClosePlan.of(spark, data)
    warehouse = _new_warehouse(spark)
    warehouse.ledger.append(plan.inputs.raw("ledger_history"))
    close.load_fact(plan.inputs, warehouse, plan.scope)
    chain_day_sets = (
        get_calendar_chain_days(plan.over(plan.programme.scope(*args)))
        for args in earlier
    )
    if closed_chain_days := set().union(*chain_day_sets):
        close.run_close(plan.over(Scope.of(closed_chain_days)), warehouse)
    catch_up_scope = replace(plan.scope, last_day=plan.scope.last_day or last_day)
    return catch_up(plan.over(catch_up_scope), warehouse)


def backfill_signoff(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Backfill by month, rerun the first chunk, and return the stored sign-off totals."""
    plan = ClosePlan.of(spark, data)
    warehouse = _new_warehouse(spark)
    backfill = MonthlyBackfill(
        "all", plan.inputs, warehouse, plan.scope, programme=plan.programme
    )
    if steps := backfill.run():
        chain_code, first_day, _, _ = steps[0]
        backfill.redo(chain_code, first_day)
    monthly_totals = backfill.sign_off().withColumn(
        "first_day", day_to_month("first_day")
    )
    return monthly_totals.withColumnRenamed("first_day", "month")


def month_end_close(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Load and repair the ledger history, close later days, and return monthly chain balances."""
    plan = ClosePlan.of(spark, data)
    warehouse = _new_warehouse(spark)
    warehouse.ledger.append(plan.inputs.raw("ledger_history"))
    return close_month_end(plan, warehouse, close_gaps=False)


def member_erasure(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Load the ledger history, erase long-inactive members, and return the ledger table."""
    ledger = _new_warehouse(spark).ledger
    ledger.append(ClosePlan.of(spark, data).inputs.raw("ledger_history"))
    erase_absent_members(ledger)
    return ledger.read()


def ticket_trace(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each ticket's row count at every step of the close, and its posted points."""
    plan = ClosePlan.of(spark, data)
    return trace_tickets(plan.inputs, *plan.chains_and_days(), plan.programme)


def double_load_repair(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Load the ledger history, remove duplicate loads, and return a report per chain and day."""
    ledger = _new_warehouse(spark).ledger
    ledger.append(ClosePlan.of(spark, data).inputs.raw("ledger_history"))
    return repair_double_loads(ledger)


def product_dimension_upsert(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Load the product dimension and insert missing codes from the product master and ledger."""
    inputs = ClosePlan.of(spark, data).inputs
    dimension = Table(spark, new_temp_path(spark, "dim_product"), schemas.DIM_PRODUCT)
    dimension.append(inputs.clean("dim_product"))
    return add_missing_products(
        dimension, inputs.raw("products"), inputs.raw("ledger_history")
    )


def customer_balance_upsert(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Upsert customer balances from the ledger history by month, then replay the last month."""
    history = ClosePlan.of(spark, data).inputs.raw("ledger_history")
    balance_store = MonthlyBalanceStore(spark, new_temp_path(spark, "balances"))
    merged_months = balance_store.catch_up(history)
    if merged_months:
        balance_store.merge_month(history, merged_months[-1])
    return balance_store.read()


def audit_totals(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the per-chain totals used for manual sign-off of a close."""
    return close.dry_run_close(ClosePlan.of(spark, data))


def active_products(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the products in the product master that a member bought, per chain and day."""
    return ClosePlan.of(spark, data).active_products


def product_counts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count the distinct products in the product master and those ever active in each chain."""
    plan = ClosePlan.of(spark, data)
    product_codes = stack(
        create_literal_df(
            spark, zip(["master", *plan.scope.chain_codes]), "scope string"
        ),
        plan.inputs.clean("products").select(
            lit("master").alias("scope"), "product_code"
        ),
        plan.active_products.select(col("chain_code").alias("scope"), "product_code"),
    )
    return product_codes.groupBy("scope").agg(
        count_distinct("product_code").alias("product_count")
    )


def ticket_lines(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return sales per ticket and product, with the ticket's points prorated by gross share."""
    return ClosePlan.of(spark, data).ticket_lines


def campaign_discounts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the campaign discount per ticket and product."""
    return ClosePlan.of(spark, data).campaign_discounts


def enriched_lines(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return all ticket lines enriched with POS measures and promotions."""
    return ClosePlan.of(spark, data).enriched_lines.select(
        *TICKET_LINE_COLUMNS,
        "gross",
        "net",
        "loyalty_discount",
        "points_ticket",
        "points_spent",
        "promo_units",
        "is_loyalty_promo",
        "is_campaign",
        "campaign_discount",
    )


def late_scan_updates(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write ticket lines using same-day scans, apply late-arriving scans, and return the changes.

    Shows which lines would be incorrect in a midnight close. Stored lines are not reshuffled.
    """
    plan = ClosePlan.of(spark, data)
    is_late = coalesce(date_to_day(col("loaded_at")) > col("day"), lit(False))
    on_time_inputs = plan.inputs.replacing(
        pos_lines=plan.inputs.raw("pos_lines").filter(~is_late)
    )
    on_time_plan = ClosePlan(on_time_inputs, plan.scope, plan.programme)
    line_store = LineStore.create(on_time_plan, new_temp_path(spark, "lines"))
    line_store.add_scans(plan.scans.filter(is_late), batch=1)
    return line_store.changes(batch=1)


def reconciliation_flags(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each redemption candidate with flags for the feeds and promotions it appears in."""
    return reconcile.filter_redemption_candidates(ClosePlan.of(spark, data).key_flags)


def control_totals(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the net loyalty discount that redemptions must sum to, per chain and day."""
    return ClosePlan.of(spark, data).control_totals


def discount_allocation(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return all ticket lines, valid or not, with the allocated discount and its inputs."""
    plan = ClosePlan.of(spark, data)
    base_cols = [
        *TICKET_LINE_COLUMNS,
        "net",
        "loyalty_discount",
        "points_spent",
        "is_campaign",
        "is_valid",
    ]
    # Materialize once: the basis aggregates all of a day's lines before any can be allocated.
    lines = materialize(plan.enriched_lines.select(*base_cols, "gross"))
    totals = redemption.day_totals(lines, plan.control_totals, plan.programme)
    return redemption.allocate_control_totals(lines, totals, plan.programme).select(
        *base_cols, "statutory_net", "basis", "control_total", "allocated_discount"
    )


def net_discounts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each line's discounts net of tax, at both its effective and the statutory rate."""
    plan = ClosePlan.of(spark, data)
    return diagnostics.net_discounts(
        plan.ticket_lines, plan.campaign_discounts, plan.programme
    )


def pos_ticket_points(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the points printed by the POS for each ticket also present in the ticket lines."""
    plan = ClosePlan.of(spark, data)
    return diagnostics.printed_ticket_points(plan.snapshot, plan.active_sales)


def ticket_rollup(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Aggregate ticket lines with computed and printed points, separately for each net amount."""
    plan = ClosePlan.of(spark, data)
    return diagnostics.ticket_rollup(plan.enriched_lines, plan.programme)


def ticket_summary(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return one row of sales, margin and points per ticket."""
    plan = ClosePlan.of(spark, data)
    return diagnostics.ticket_summary(plan.enriched_lines, plan.programme)


def points_value(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the monetary value of the points spent on each ticket line."""
    plan = ClosePlan.of(spark, data)
    return diagnostics.points_value(plan.enriched_lines, plan.programme)


def redeemed_product_flag(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return all ticket lines, flagged if anyone redeemed the product in that chain and day."""
    plan = ClosePlan.of(spark, data)
    lines = plan.ticket_lines
    facts = plan.loyalty_facts
    return diagnostics.redeemed_product_flag(lines, facts, plan.sales_digest)


def key_day_filter(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return sold ticket-product keys, across all chains, whose ticket ID encodes a calendar day."""
    inputs = ClosePlan.of(spark, data).inputs
    return diagnostics.keys_by_ticket_day(
        inputs.clean("sales_lines"), inputs.raw("calendar")
    )


def period_index(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the calendar's months with a 1-based index."""
    return diagnostics.period_index(ClosePlan.of(spark, data).days)
