"""Queries that train and apply each model on a directory of Parquet inputs or a plan's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillpoints.analytics.history import scalar_aggregate
from tillpoints.models import (
    anomalies,
    forecast,
    next_month,
    regressions,
    segments,
    trials,
    uplift,
)
from tillpoints.models.lifetime_value import lifetime_value
from tillpoints.models.recommendations import distinct_purchases, recommend
from tillpoints.operators.till import with_ticket_ids
from tillpoints.plans.close_plan import ClosePlan, PlanSource
from tillpoints.session import new_temp_path


def _read_ledger(spark: SparkSession, data: PlanSource) -> DataFrame:
    return ClosePlan.of(spark, data).inputs.raw("ledger_history")


def customer_segments(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Group members into four segments by visit frequency, spend and redemption behaviour."""
    return segments.segment_members(
        segments.build_member_profiles(_read_ledger(spark, data))
    )


def lapse_model(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each member's lapse probability and actual outcome for the ledger's last month."""
    predictions = next_month.backtest(
        _read_ledger(spark, data), "lapsed", new_temp_path(spark, "model")
    )
    return predictions.withColumnRenamed("probability", "lapse_probability")


def redemption_propensity(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each member's redemption propensity and actual outcome for the ledger's last month."""
    predictions = next_month.backtest(
        _read_ledger(spark, data), "redeemed", new_temp_path(spark, "model")
    )
    return predictions.withColumnRenamed("probability", "propensity")


def reward_recommendations(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Recommend five unpurchased products per member, holding out the ledger's last month."""
    ledger = _read_ledger(spark, data)
    return recommend(
        distinct_purchases(
            ledger.filter(col("month") < scalar_aggregate(ledger, F.max("month")))
        )
    )


def points_forecast(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each store's forecast and actual points for the ledger's last 28 days."""
    return forecast.backtest(_read_ledger(spark, data))


def customer_lifetime_value(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate each member's sales over three years, net of redemption costs."""
    plan = ClosePlan.of(spark, data)
    return lifetime_value(_read_ledger(spark, plan), plan.programme)


def control_total_estimate(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate a control total for every day, including days for which the warehouse has none."""
    plan = ClosePlan.of(spark, data)
    return regressions.estimate_control_totals(
        plan.sales, plan.control_totals, plan.programme
    )


def price_elasticity(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate each product's price elasticity of demand from the prices paid."""
    return regressions.price_elasticity(
        ClosePlan.of(spark, data).inputs.clean("sales_lines")
    )


def campaign_uplift(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate member spend uplift in the feed's second half from taking an offer in the first."""
    plan = ClosePlan.of(spark, data)
    ledger = plan.inputs.raw("ledger_history")
    outcome_start_day = uplift.middle_day(plan.sales)
    cohort = uplift.build_study_cohort(
        plan.sales, ledger, outcome_start_day, plan.programme
    )
    return uplift.estimate_offer_uplift(cohort)


def offer_trial_effects(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Estimate each offer's intention-to-treat effect on member spend in a randomised trial."""
    inputs = ClosePlan.of(spark, data).inputs
    tables = map(inputs.clean, ("offer_members", "sales_lines", "offer_sales"))
    return trials.estimate_trial_effects(trials.build_trial_cohort(*tables))


def ticket_anomaly_scores(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Rank all tickets by anomaly score over points, discount, return, card and cashier signals."""
    plan = ClosePlan.of(spark, data)
    till_rows = with_ticket_ids(plan.pos, plan.stores, plan.programme)
    products = plan.inputs.clean("products")
    signals = anomalies.ticket_signals(plan.sales, till_rows, products, plan.programme)
    return anomalies.rank_anomalies(signals)


def review_queue_yield(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the audited fraud rate per decile of the anomaly ranking, to set the review depth."""
    plan = ClosePlan.of(spark, data)
    reviews = plan.inputs.clean("ticket_reviews")
    return anomalies.review_yield(ticket_anomaly_scores(spark, plan), reviews)
