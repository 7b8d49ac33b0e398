"""Entry points that run each data quality check on a Parquet input folder or a plan's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoints.functions.money import MONEY_TYPE, total
from tillpoints.plans.close_plan import ClosePlan, PlanSource
from tillpoints.quality import close_variances, feed_agreement, input_checks
from tillpoints.quality.validation import FeedTables, validate_pos, validate_sales
from tillpoints.session import new_temp_path


def sales_feed_validation(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write accepted and quarantined sales rows, and return counts per day and status."""
    plan = ClosePlan.of(spark, data)
    tables = map(plan.inputs.raw, ("sales_lines", "products", "calendar"))
    target = FeedTables(spark, new_temp_path(spark, "validation"), "sales_lines")
    validate_sales(*tables, target, plan.programme)
    return target.summary(total("gross", MONEY_TYPE).alias("gross"))


def pos_feed_validation(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write accepted and quarantined till rows, and return counts per day and status."""
    plan = ClosePlan.of(spark, data)
    tables = map(plan.inputs.raw, ("pos_lines", "stores", "calendar"))
    target = FeedTables(spark, new_temp_path(spark, "validation"), "pos_lines")
    validate_pos(*tables, target, plan.programme)
    return target.summary(total("points_spent").alias("points_spent"))


def dimension_key_check(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Find duplicate and null codes in the master and dimension tables."""
    inputs = ClosePlan.of(spark, data).inputs
    tables = {name: inputs.clean(name) for name in input_checks.LOOKUP_CODES}
    return input_checks.find_invalid_lookup_codes(tables)


def ticket_total_check(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Find tickets whose lines do not sum to a single ticket total."""
    return input_checks.find_inconsistent_tickets(
        ClosePlan.of(spark, data).inputs.clean("sales_lines")
    )


def store_mapping_coverage(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Classify each store code in the till feed as mapped, shared, excluded or unknown."""
    plan = ClosePlan.of(spark, data)
    pos_lines, stores = map(plan.inputs.clean, ("pos_lines", "stores"))
    return input_checks.store_mapping_coverage(pos_lines, stores, plan.programme)


def store_chain_check(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Map stores to chains by chain name, and report sales and warehouse keys that disagree."""
    plan = ClosePlan.of(spark, data)
    tables = map(plan.inputs.clean, ("stores", "sales_lines", "dim_store"))
    return input_checks.store_chains(*tables, plan.programme)


def feed_arrival_report(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Report each feed's arrival lag, to help decide when a day can be closed."""
    inputs = ClosePlan.of(spark, data).inputs
    feeds = {"sales": inputs.raw("sales_lines"), "pos": inputs.raw("pos_lines")}
    return input_checks.arrival_lag_report(feeds, inputs.raw("calendar"))


def till_points_variance(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Compare till-printed points with points due under the earning rule, per ticket."""
    plan = ClosePlan.of(spark, data)
    return feed_agreement.till_points_variance(plan.sales, plan.scans, plan.programme)


def feed_gaps(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count ticket-product pairs found in only one feed, per store and day."""
    plan = ClosePlan.of(spark, data)
    return feed_agreement.feed_gaps(plan.sales, plan.scans)


def pos_point_conflicts(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Find redeemed ticket-product pairs with conflicting till rows."""
    return feed_agreement.point_conflicts(ClosePlan.of(spark, data).scans)


def clock_drift_matches(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Find tickets that fail to reconcile only because the till clock is a few minutes off."""
    plan = ClosePlan.of(spark, data)
    return feed_agreement.clock_drift_matches(plan.sales, plan.scans)


def control_total_bridge(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Break down the daily variance between the control total and the published net discount."""
    plan = ClosePlan.of(spark, data)
    return close_variances.control_total_bridge(
        plan.allocated_lines, plan.day_totals, trading_days=plan.active_products
    )


def discount_outcomes(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Report how much of each day's loyalty discount was published, and why the rest was not."""
    plan = ClosePlan.of(spark, data)
    return close_variances.discount_outcomes(
        plan.sales,
        plan.loyalty_facts,
        plan.inactive_products,
        plan.stores,
        plan.programme,
    )


def fact_key_gaps(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return ledger totals for store and product codes missing from the dimension tables."""
    inputs = ClosePlan.of(spark, data).inputs
    tables = map(inputs.clean, ("ledger_history", "dim_store", "dim_product"))
    return close_variances.fact_key_gaps(*tables)


def store_control_variance(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Compare each store's published redemption cost with its warehouse amounts, per month."""
    plan = ClosePlan.of(spark, data)
    return close_variances.store_control_variance(plan.control_amounts, plan.redemption)


def points_leakage(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Report under- and over-accrual relative to the points due on member tickets."""
    plan = ClosePlan.of(spark, data)
    return close_variances.points_leakage(plan.sales, plan.accrual, plan.programme)
