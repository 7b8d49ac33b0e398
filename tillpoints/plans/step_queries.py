"""Queries for individual steps of the close, used to trace a published value to its source rows.

Queries are listed in pipeline order. Each covers the chains and days of the given plan, or all
those in a directory of Parquet inputs, and publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag, is_flag_set, line_key_text
from tillpoints.functions.money import MILLI_TYPE, MONEY_TYPE, total
from tillpoints.operators import ledger, reconcile, till
from tillpoints.operators.joins import add_match_flag, lookup, stack
from tillpoints.operators.keys import (
    CHAIN_DAY_KEY,
    LINE_KEY,
    TICKET_KEY,
    TICKET_LINE_COLUMNS,
)
from tillpoints.operators.sales import sum_points
from tillpoints.plans.close_plan import ClosePlan, PlanSource
from tillpoints.plans.queries import net_discounts


def rows_per_calendar_day(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count the sales and POS rows for each calendar day in scope."""
    plan = ClosePlan.of(spark, data)
    feeds = {"sales_rows": plan.sales, "till_rows": plan.pos}
    indicator_dfs = (
        feed.select("day", lit(1).alias(name)) for name, feed in feeds.items()
    )
    return (
        stack(plan.days, *indicator_dfs)
        .groupBy("day")
        .agg(*(count(n).alias(n) for n in feeds))
    )


def sales_rows_read(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the sales rows a close reads, trimmed and filtered to its chains and calendar days."""
    return ClosePlan.of(spark, data).sales


def till_rows_read(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the POS rows a close reads, trimmed and filtered to calendar days."""
    return ClosePlan.of(spark, data).pos


def remapped_store_codes(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count rows per day for each POS store code that the close remaps."""
    plan = ClosePlan.of(spark, data)
    mapped_code = rules.remap_store_code(plan.programme).alias("mapped_code")
    return (
        plan.pos.groupBy("day", "legacy_store_code", mapped_code)
        .agg(count("*").alias("line_count"))
        .filter(~col("legacy_store_code").eqNullSafe(col("mapped_code")))
    )


def sales_by_store(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count sales rows per chain and store, and flag the stores eligible for redemption."""
    plan = ClosePlan.of(spark, data)
    join_keys = ["chain_code", "store_code"]
    store_counts = plan.sales.groupBy(join_keys).agg(count("*").alias("line_count"))
    return add_match_flag(store_counts, plan.stores, join_keys, "can_redeem")


def till_rows_with_stores(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Join POS rows to every store matching their code, adding the chain, store and ticket ID."""
    plan = ClosePlan.of(spark, data)
    joined_df = till.with_ticket_ids(plan.pos, plan.stores, plan.programme)
    return joined_df.select(
        *plan.pos.columns, "chain_code", "store_code", "month", "ticket_id"
    )


def till_ticket_ids(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return reconstructed POS ticket IDs and their components; the ID is null if any is missing."""
    id_cols = ["store_code", "day", "register", "ticket_number", "time"]
    return till_rows_with_stores(spark, data).select(*id_cols, "ticket_id").distinct()


def product_scans(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return POS product scans before deduplication and propagation of redemption evidence."""
    return ClosePlan.of(spark, data).scans


def evidence_keys(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the line keys with POS evidence of the loyalty promotion or spent points."""
    return till.get_evidence_keys(ClosePlan.of(spark, data).scans)


def snapshot_rows(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the deduplicated scans that a close would write to its snapshot (dry run)."""
    return ClosePlan.of(spark, data).snapshot


def sold_products(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the products sold per chain and day, flagging the active ones."""
    return ClosePlan.of(spark, data).sold_products


def active_sales_rows(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return sales rows for active products; other rows produce no accruals or redemptions."""
    return ClosePlan.of(spark, data).active_sales


def promoted_sales_rows(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the sales rows under the loyalty promotion or the campaign."""
    plan = ClosePlan.of(spark, data)
    return plan.sales.filter(rules.is_promoted(plan.programme))


def ticket_points(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the whole points earned per ticket, customer type and ticket total."""
    lines = ClosePlan.of(spark, data).ticket_lines
    return lines.select(
        *TICKET_KEY, "customer_type", "ticket_total", "ticket_points"
    ).distinct()


def points_proration(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each ticket's totals with the gross and prorated points of its active products."""
    lines = ClosePlan.of(spark, data).ticket_lines
    return lines.groupBy(*TICKET_KEY, "ticket_total", "ticket_points").agg(
        F.sum("gross").cast(MONEY_TYPE).alias("gross"),
        sum_points().alias("points_earned"),
    )


def loyalty_promo_keys(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the line keys of active products sold under the loyalty promotion."""
    plan = ClosePlan.of(spark, data)
    promo_sales = plan.active_sales.filter(rules.is_loyalty_promo(plan.programme))
    return promo_sales.select(LINE_KEY).dropna().distinct()


def promoted_keys(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return all campaign line keys, plus the loyalty promotion keys of active products."""
    plan = ClosePlan.of(spark, data)
    return reconcile.reconcile_promoted_keys(plan.promoted_keys, plan.inactive_products)


def line_facts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the POS measures and promotions used to enrich ticket lines, one row per line key."""
    plan = ClosePlan.of(spark, data)
    active_keys = plan.active_sales.select(LINE_KEY).distinct()
    return lookup(plan.line_facts, active_keys, LINE_KEY, "left_semi")


def source_key_sets(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return every line key in the ticket lines or the snapshot, with source membership flags."""
    flags = ClosePlan.of(spark, data).key_flags
    source_keys = flags.filter(is_flag_set("in_sales") | is_flag_set("in_pos"))
    return source_keys.select(*LINE_KEY, "in_sales", "in_pos", "pos_no_evidence")


def redemption_candidates(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the line keys to reconcile, with their display text and a promotion flag."""
    candidates = reconcile.filter_redemption_candidates(
        ClosePlan.of(spark, data).key_flags
    )
    is_promoted = to_flag(is_flag_set("is_loyalty_promo") | is_flag_set("is_campaign"))
    return candidates.select(
        *LINE_KEY, line_key_text().alias("line_key"), is_promoted.alias("is_promoted")
    )


def unpromoted_keys(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the keys of ticket lines under neither the loyalty promotion nor the campaign."""
    flags = ClosePlan.of(spark, data).key_flags
    return flags.filter(is_flag_set("other_concept")).select(LINE_KEY)


def valid_lines(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the ticket lines whose loyalty promotion is confirmed by the POS feed."""
    lines = ClosePlan.of(spark, data).valid_lines
    return lines.select(
        *TICKET_LINE_COLUMNS, "loyalty_discount", "points_spent", "is_campaign"
    )


def tax_shares(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count ticket lines by tax share; a nonzero, non-statutory share means rounding or an error."""
    lines = net_discounts(spark, data)
    return lines.groupBy(*CHAIN_DAY_KEY, "tax_share").agg(
        count("*").alias("line_count")
    )


def _sum_daily_net_discounts(lines: DataFrame, tax_method: str) -> DataFrame:
    measures = ("loyalty_net", "campaign_net")
    return lines.groupBy(CHAIN_DAY_KEY).agg(
        *(total(f"{m}_{tax_method}", MILLI_TYPE).alias(m) for m in measures)
    )


def effective_net_discounts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return daily loyalty and campaign discounts, net of tax at each line's effective rate."""
    return _sum_daily_net_discounts(net_discounts(spark, data), "effective")


def statutory_net_discounts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return daily loyalty and campaign discounts, net of tax at the statutory rate."""
    return _sum_daily_net_discounts(net_discounts(spark, data), "statutory")


def control_amounts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the warehouse amounts that make up the control totals, with their chain and store."""
    return ClosePlan.of(spark, data).control_amounts


def day_totals(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the allocation basis and the control total it is scaled to, per chain and day."""
    return ClosePlan.of(spark, data).day_totals


def allocated_lines(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the valid lines with their daily basis, control total and allocated discount."""
    allocation_cols = ["statutory_net", "basis", "control_total", "allocated_discount"]
    return ClosePlan.of(spark, data).allocated_lines.select(
        *TICKET_LINE_COLUMNS, *allocation_cols
    )


def redemption_entries(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the redemption entries that a close would write (dry run)."""
    return ClosePlan.of(spark, data).redemption


def accrual_entries(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the accrual entries, each with the number of ticket lines aggregated into it."""
    return ClosePlan.of(spark, data).accrual


def ledger_entries(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the rows that a close would post to the ledger (dry run)."""
    return ClosePlan.of(spark, data).ledger


def fact_rows(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the rows that a close would load into the fact table (dry run)."""
    plan = ClosePlan.of(spark, data)
    return ledger.fact_rows(
        plan.ledger, *map(plan.inputs.clean, ("dim_store", "dim_product"))
    )


def surrogate_keys_used(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each distinct store-product pair in sales with its fact table surrogate keys."""
    plan = ClosePlan.of(spark, data)
    natural_keys = plan.sales.select("store_code", "product_code").distinct()
    keyed_df = ledger.with_surrogate_keys(
        natural_keys, *map(plan.inputs.clean, ("dim_store", "dim_product"))
    )
    return keyed_df.select(*natural_keys.columns, "store_key", "product_key")
