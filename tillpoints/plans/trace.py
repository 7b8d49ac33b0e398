"""Trace tickets through the steps of a close without publishing any output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillpoints.functions.money import MILLI_TYPE, total
from tillpoints.operators import till
from tillpoints.operators.joins import stack
from tillpoints.operators.keys import TICKET_KEY
from tillpoints.plans.close_plan import ClosePlan, SharingPlan
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.session import caching, materialize
from tillpoints.sources.inputs import Inputs

_STEPS = ("sales", "scan", "line", "valid", "accrual", "redemption")


def trace_tickets(
    inputs: Inputs,
    chain_names: str | Iterable[str],
    first_day: int,
    last_day: int,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Return per-step row counts and posted points for each ticket in the sales or POS feed.

    A drop in the count identifies the step where lines were lost. Null ticket IDs are grouped into
    one row per chain and day.
    """
    plan = ClosePlan(
        inputs, programme.scope(chain_names, first_day, last_day), programme
    )
    # Unlike a checkpoint, a cache preserves the lines' partitioning by ticket.
    with caching() as cache:
        return materialize(_aggregate_steps_by_ticket(SharingPlan(plan, cache)))


def _aggregate_steps_by_ticket(plan: SharingPlan) -> DataFrame:
    def select_step_metrics(step: str, df: DataFrame, *measure_cols: str) -> DataFrame:
        return df.select(*TICKET_KEY, lit(1).alias(f"{step}_rows"), *measure_cols)

    accrual = plan.accrual.withColumnRenamed("line_count", "line_rows")
    step_metrics = stack(
        plan.line_sums.select(*TICKET_KEY, "sales_rows"),
        select_step_metrics("scan", till.deduplicate_scans(plan.scans)),
        select_step_metrics("valid", plan.valid_lines),
        select_step_metrics("accrual", accrual, "line_rows", "points_accrued"),
        select_step_metrics(
            "redemption", plan.redemption, "points_redeemed", "discount_net"
        ),
    )
    return step_metrics.groupBy(TICKET_KEY).agg(
        *(total(f"{step}_rows").alias(f"{step}_rows") for step in _STEPS),
        total("points_accrued", MILLI_TYPE).alias("points_accrued"),
        total("points_redeemed").alias("points_redeemed"),
        total("discount_net", MILLI_TYPE).alias("discount_net"),
    )
