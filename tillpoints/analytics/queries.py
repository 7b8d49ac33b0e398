"""Report entry points. Each reads its inputs from a Parquet directory or an existing plan."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillpoints.analytics import members, oversight, points, sketches, trading
from tillpoints.analytics.baskets import Baskets
from tillpoints.analytics.breakage import breakage_curve
from tillpoints.functions import rules
from tillpoints.functions.collation import normalize_case
from tillpoints.operators.joins import join_calendar
from tillpoints.plans.close_plan import ClosePlan, PlanSource
from tillpoints.session import new_temp_path
from tillpoints.sources.tables import Table

COMPARED_RATES = (Decimal("5"), Decimal("7.5"), Decimal("10"), Decimal("15"))


def _read_ledger(spark: SparkSession, data: PlanSource) -> DataFrame:
    return ClosePlan.of(spark, data).inputs.raw("ledger_history")


def _read_all_sales(spark: SparkSession, data: PlanSource) -> DataFrame:
    return normalize_case(ClosePlan.of(spark, data).inputs.clean("sales_lines"))


def _read_calendar_feed(spark: SparkSession, data: PlanSource, feed: str) -> DataFrame:
    inputs = ClosePlan.of(spark, data).inputs
    return join_calendar(inputs.clean(feed), inputs.raw("calendar"))


def monthly_statements(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each member's monthly points statement, with opening and closing balances."""
    return points.monthly_statements(_read_ledger(spark, data))


def points_liability(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return outstanding points and their accounting value per chain and day."""
    plan = ClosePlan.of(spark, data)
    ledger, calendar = map(plan.inputs.raw, ("ledger_history", "calendar"))
    return points.points_liability(ledger, calendar, plan.programme)


def chain_settlement(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Compute monthly settlements for points earned in one chain and redeemed in another."""
    plan = ClosePlan.of(spark, data)
    return points.chain_settlement(_read_ledger(spark, plan), plan.programme)


def points_aging(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the age of each member's unspent points, assuming FIFO redemption."""
    return points.points_aging(_read_ledger(spark, data))


def points_breakage_curve(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the share of points still unredeemed at each age, adjusted for right censoring."""
    return breakage_curve(_read_ledger(spark, data))


def overdrawn_spells(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the periods in which a member's points balance in the ledger was negative."""
    return points.overdrawn_spells(_read_ledger(spark, data))


def points_expiry(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the points each member would lose under a 90-day expiry rule."""
    return points.points_expiry(_read_ledger(spark, data))


def customer_rfm(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Score each member from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return members.rfm_scores(_read_ledger(spark, data))


def cohort_retention(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Count the members of each monthly cohort who shop, and who redeem, in later months."""
    return members.cohort_retention(_read_ledger(spark, data))


def card_households(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Assign each customer to a household based on shared loyalty cards."""
    return members.card_households(_read_all_sales(spark, data))


def loyalty_cube(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Aggregate sales, discounts and points by month, region and category, with all subtotals."""
    inputs = ClosePlan.of(spark, data).inputs
    return trading.loyalty_cube(
        *map(inputs.raw, ("ledger_history", "stores", "products"))
    )


def top_redeemed_products(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the top ten products by points redeemed per chain and month."""
    return trading.top_redeemed_products(_read_ledger(spark, data))


def product_abc(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Assign products to ABC classes by cumulative share of points issued."""
    return trading.product_abc(_read_ledger(spark, data))


def identified_share_trend(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return members' daily and rolling 28-day share of each store's net sales."""
    return trading.identified_share_trend(_read_ledger(spark, data))


def earn_rate_comparison(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Compare points issued and their cost under alternative earn rates (spend per point)."""
    plan = ClosePlan.of(spark, data)
    return trading.earn_rate_comparison(plan.sales, COMPARED_RATES, plan.programme)


def promotion_margins(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Aggregate sales, discount and margin by promotion type."""
    plan = ClosePlan.of(spark, data)
    return trading.promotion_margins(plan.sales, plan.programme)


def redemption_baskets(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return sales and margin for the other items on tickets with the loyalty promotion."""
    plan = ClosePlan.of(spark, data)
    return trading.redemption_baskets(plan.sales, plan.programme)


def basket_pairs(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return Baskets(_read_all_sales(spark, data)).pairs()


def frequent_baskets(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return frequent itemsets of two to four products in members' baskets."""
    plan = ClosePlan.of(spark, data)
    return Baskets(
        _read_all_sales(spark, plan).filter(rules.is_member(plan.programme))
    ).bundles()


def return_matching(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Match each member's returns to their most recent prior purchase of the same product."""
    plan = ClosePlan.of(spark, data)
    return oversight.match_returns(
        _read_calendar_feed(spark, plan, "sales_lines"), plan.programme
    )


def card_overuse(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return loyalty cards used on five or more tickets within an hour."""
    return oversight.overused_cards(_read_calendar_feed(spark, data, "sales_lines"))


def cashier_outliers(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Compare each cashier's redemption ticket rate with that of their peers."""
    plan = ClosePlan.of(spark, data)
    return oversight.cashier_outliers(
        _read_calendar_feed(spark, plan, "pos_lines"), plan.programme
    )


def redemption_audit_sample(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Randomly sample five redemption tickets per store and month for audit."""
    return oversight.audit_sample(_read_ledger(spark, data))


def approx_member_reach(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Write a sketch per chain and day, then estimate daily and 28-day distinct members."""
    table = Table(
        spark, new_temp_path(spark, "member_sketches"), sketches.MEMBER_SKETCHES_SCHEMA
    )
    table.replace(sketches.daily_member_sketches(_read_ledger(spark, data)))
    return sketches.member_reach(table.read())


def approx_ticket_quantiles(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate quantiles of members' ticket totals per store and month."""
    plan = ClosePlan.of(spark, data)
    sales = _read_calendar_feed(spark, plan, "sales_lines")
    return sketches.ticket_quantiles(sales, plan.programme)


def approx_heavy_products(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the heavy-hitter products in each chain's sales lines, with estimated counts."""
    plan = ClosePlan.of(spark, data)
    in_programme = plan.scope.row_filter()
    return sketches.heavy_products(_read_all_sales(spark, plan).filter(in_programme))


def approx_store_overlap(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate the number of members shared by each pair of stores."""
    return sketches.store_overlap(_read_ledger(spark, data))
