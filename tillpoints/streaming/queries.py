"""Queries that replay each streaming job over a Parquet directory or a plan's inputs.

The input is delivered in three chunks, and the job is stopped and restarted between them. Output
tables and checkpoints are written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoints.plans.close_plan import ClosePlan, PlanSource
from tillpoints.session import new_temp_path
from tillpoints.streaming import ledger_jobs, sales_jobs, till_jobs
from tillpoints.streaming.job import StreamJob, replay


def _replay_job(
    job_type: type[StreamJob], spark: SparkSession, data: PlanSource
) -> DataFrame:
    plan = ClosePlan.of(spark, data)
    return replay(job_type(plan.inputs, new_temp_path(spark, "stream"), plan.programme))


def stream_pos_snapshot(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the POS snapshot built by upserting each micro-batch of scans."""
    return _replay_job(till_jobs.SnapshotStream, spark, data)


def stream_hourly_redemptions(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return scan counts and points spent per store and hour of sale."""
    return _replay_job(till_jobs.HourlyRedemptionsStream, spark, data)


def stream_cashier_sessions(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each cashier's sessions with the points spent per session."""
    return _replay_job(till_jobs.CashierSessionsStream, spark, data)


def stream_ticket_points(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the points credited to members' tickets, excluding quarantined late lines."""
    return _replay_job(sales_jobs.TicketPointsStream, spark, data)


def stream_accrual_refresh(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the accrual, recomputed for each chain and day that receives new sales lines."""
    return _replay_job(sales_jobs.AccrualStream, spark, data)


def stream_redemption_match(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each loyalty-promotion sale and whether a POS scan confirmed it within 48 hours."""
    return _replay_job(sales_jobs.RedemptionMatchStream, spark, data)


def stream_balances(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return each member's posted points balance, aggregated from the ledger stream."""
    return _replay_job(ledger_jobs.BalancesStream, spark, data)


def stream_fact_load(spark: SparkSession, data: PlanSource) -> DataFrame:
    """Return the warehouse fact table after loading each streamed ledger entry exactly once."""
    return _replay_job(ledger_jobs.FactStream, spark, data)
