"""Estimate each member's lifetime value: future sales less the cost of redeemed points.

Churn is never observed directly. Each member is assumed to have a constant visit rate and a constant
rate of permanent churn (Schmittlein, Morrison and Colombo, 1987). A mixture over those rates is
fitted to members' *visit patterns*: frequency and recency, in exact visits and days. Only the
mixture weights, one per rate pair, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when
from pyspark.sql.types import StructType

from tillpoints.analytics.history import get_member_entries
from tillpoints.functions import rules
from tillpoints.functions.days import to_epoch_day
from tillpoints.functions.money import coalesce_zero, share, total
from tillpoints.programme import Programme
from tillpoints.session import materialize

# Further EM iterations improve the likelihood by less than 0.01 per member.
FITTING_STEPS = 12

# Floor on the mixture weights, so that no rate pair has zero probability.
_MIN_MEMBERS = 1e-12

# Floor on the prior weight, so that a member without lines falls back to the population mean.
_MIN_PRIOR = 1e-6

_VISIT_PATTERN_COLUMNS = ["repeat_visits", "days_active", "days_silent"]

# Grid of daily rates: one visit in two years to one a day, with lifetimes of two weeks to ten years.
_VISIT_RATE, _LEAVE_RATE = (
    rates.ravel()
    for rates in np.meshgrid(
        np.geomspace(1 / 730, 1, 24), np.geomspace(1 / 3650, 1 / 14, 10)
    )
)


def _weighted_sum_of_squares(amount: Column, units: Column) -> Column:
    """Aggregate the squared deviations of the per-unit amounts, weighted by units."""
    return F.sum(share(amount**2, units)) - share(F.sum(amount) ** 2, F.sum(units))


def _summarise_members(ledger: DataFrame) -> DataFrame:
    """Return each member's visit pattern and total visits, lines, spend and redeemed points."""
    (last_epoch_day,) = ledger.agg(coalesce_zero(to_epoch_day(F.max("day")))).first()
    days_ago = last_epoch_day - to_epoch_day("day")
    visits = count("*")
    return (
        get_member_entries(ledger)
        .groupBy("customer_id", "day")
        .agg(
            count_if(rules.is_accrual()).alias("lines"),
            total(when(rules.is_accrual(), col("net")), "double").alias("net"),
            total("points_redeemed").alias("redeemed"),
        )
        .groupBy("customer_id")
        .agg(
            (visits - 1).alias("repeat_visits"),
            (F.max(days_ago) - F.min(days_ago)).alias("days_active"),
            # Visits are assumed to occur at midday, and the ledger runs to the end of its last day.
            (F.min(days_ago) + 0.5).alias("days_silent"),
            visits.alias("visits"),
            F.sum("lines").alias("lines"),
            _weighted_sum_of_squares(col("lines"), lit(1)).alias("lines_scatter"),
            greatest(F.sum("net"), lit(0)).alias("net"),
            _weighted_sum_of_squares(col("net"), col("lines")).alias("net_scatter"),
            greatest(F.sum("redeemed"), lit(0)).alias("redeemed"),
        )
    )


def _with_visit_forecasts(members: DataFrame, future_visits: np.ndarray) -> DataFrame:
    """Add ``active_probability`` and the posterior expected ``visits_ahead`` for each member.

    The mixture is fitted by expectation-maximisation, with one aggregation per iteration. Functions
    that run on executors are nested so that they are serialised by value with the job.
    """
    visit_rate = _VISIT_RATE
    churn_rate = _LEAVE_RATE
    event_rate = _VISIT_RATE + _LEAVE_RATE

    def compute_posteriors(
        batch: pd.DataFrame, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posteriors P(rate pair) and P(rate pair and still active) for each row."""
        repeat_visits, days_active, days_inactive = (
            batch[[name]].to_numpy() for name in _VISIT_PATTERN_COLUMNS
        )
        log_joint = (
            np.log(weights)
            + repeat_visits * np.log(visit_rate)
            - event_rate * days_active
        )
        joint_at_last_visit = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        p_no_event = np.exp(-event_rate * days_inactive)
        joint_active = joint_at_last_visit * p_no_event
        joint = (
            joint_active
            + joint_at_last_visit * (1 - p_no_event) * churn_rate / event_rate
        )
        likelihood = joint.sum(axis=1, keepdims=True)
        return joint / likelihood, joint_active / likelihood

    def sum_posteriors(
        weights: np.ndarray, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            expected_counts = (
                batch["count"].to_numpy() @ compute_posteriors(batch, weights)[0]
            )
            yield pd.DataFrame(
                {"rates": np.arange(len(weights)), "members": expected_counts}
            )

    def predict_visits(
        weights: np.ndarray, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, active_posterior = compute_posteriors(batch, weights)
            p_active = active_posterior.sum(axis=1).clip(0, 1)
            yield batch.assign(
                active_probability=p_active,
                visits_ahead=active_posterior @ future_visits,
            )

    pattern_counts = materialize(members.groupBy(_VISIT_PATTERN_COLUMNS).count())
    weights = np.ones(len(event_rate))
    for _ in range(FITTING_STEPS):
        batch_counts = pattern_counts.mapInPandas(
            partial(sum_posteriors, weights), "rates bigint, members double"
        )
        weights = np.full(len(weights), _MIN_MEMBERS)
        for rate_index, expected_count in (
            batch_counts.groupBy("rates").sum("members").collect()
        ):
            weights[rate_index] += expected_count
    forecast_schema = StructType.fromDDL(
        "active_probability double, visits_ahead double"
    )
    return members.mapInPandas(
        partial(predict_visits, weights),
        StructType([*members.schema, *forecast_schema]),
    )


def _prior_weight(amount_col: str, units_col: str) -> Column:
    """Return an aggregate for the population mean's weight, measured in a member's own units.

    The weight grows with the ratio of within-member to between-member variance (Buhlmann-Straub
    credibility).
    """
    amount = col(amount_col)
    units = col(units_col).cast("double")
    member_count = count("*")
    within_var = share(F.sum(f"{amount_col}_scatter"), F.sum("visits") - member_count)
    denominator = F.sum(units) - share(F.sum(units**2), F.sum(units))
    between_var = share(
        _weighted_sum_of_squares(amount, units) - within_var * (member_count - 1),
        denominator,
    )
    return greatest(
        share(within_var, greatest(between_var, within_var / 100)), lit(_MIN_PRIOR)
    )


def _expected_per_visit(members: DataFrame) -> tuple[Column, Column]:
    """Estimate a member's net sales and redeemed points per visit, shrunk to the population mean.

    Lines per visit and net per line are estimated separately, because basket size is stable for a
    member while line price is mostly noise.
    """

    def shrink_to_mean(amount_col: str, units_col: str, prior_units: Column) -> Column:
        mean_expr = coalesce_zero(share(F.sum(amount_col), F.sum(units_col)))
        prior_weight, prior_mean = members.agg(prior_units, mean_expr).first()
        return (col(amount_col) + prior_weight * prior_mean) / (
            col(units_col) + prior_weight
        )

    prior_visits = _prior_weight("lines", "visits")
    prior_lines = _prior_weight("net", "lines")
    lines_per_visit = shrink_to_mean("lines", "visits", prior_visits)
    spend, points = (
        lines_per_visit * shrink_to_mean(name, "lines", prior_lines)
        for name in ("net", "redeemed")
    )
    return spend, points


def lifetime_value(
    ledger: DataFrame,
    programme: Programme,
    years: float = 3,
    yearly_discount_rate: float = 0.1,
) -> DataFrame:
    """Estimate the present value of each member's net sales and redemption cost over ``years``."""
    members = materialize(_summarise_members(ledger))
    decay_rate = _LEAVE_RATE + log1p(yearly_discount_rate) / 365
    future_visits = _VISIT_RATE * -np.expm1(-decay_rate * years * 365) / decay_rate

    spend, points = _expected_per_visit(members)
    sales = col("visits_ahead") * spend
    cost = rules.money_value(col("visits_ahead") * points, programme)
    return _with_visit_forecasts(members, future_visits).select(
        "customer_id",
        "active_probability",
        sales.alias("expected_sales"),
        cost.alias("expected_points_cost"),
        (sales - cost).alias("lifetime_value"),
    )
