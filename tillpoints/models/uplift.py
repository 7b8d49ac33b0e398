"""Incremental spend caused by taking an offer, estimated from observational data.

Members who take offers already shop the most, so a naive comparison overstates every offer's
effect. Treated and control members are therefore weighted by their probability of belonging to the
opposite group (overlap weights; Li, Morgan and Zaslavsky 2018). This balances the observed
covariates and gives near-zero weight to members with no counterpart in the other group. Unobserved
confounders can still bias the estimate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    rtrim,
    size,
    sqrt,
    when,
)

from tillpoints.analytics.history import get_member_entries
from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag, is_non_empty
from tillpoints.functions.money import coalesce_zero, share, total
from tillpoints.models.logistic import fit_logistic
from tillpoints.operators.joins import lookup, stack
from tillpoints.programme import Programme
from tillpoints.session import materialize, run_concurrently

OFFERS = {"campaign": rules.is_campaign, "points": rules.is_loyalty_promo}

_COVARIATES = [
    "visits",
    "plain_lines",
    "plain_net",
    "past_visits",
    "past_net",
    "past_redemptions",
]


def middle_day(sales: DataFrame) -> int:
    """Return the upper median of the distinct sales days, or 0 if there are none."""
    days = sorted(row.day for row in sales.select("day").distinct().collect())
    return days[len(days) // 2] if days else 0


def build_study_cohort(
    sales: DataFrame, ledger: DataFrame, outcome_start_day: int, programme: Programme
) -> DataFrame:
    """Build treatment flags, covariates and outcomes for members active before the outcome period.

    Covariates come from ledger entries that predate the feed and from purchases without an offer.
    """
    is_pre_period = col("day") < outcome_start_day
    offer_flags = {
        name: to_flag(is_pre_period & predicate(programme))
        for name, predicate in OFFERS.items()
    }
    is_baseline = is_pre_period & (greatest(*offer_flags.values()) == 0)
    active_members = (
        sales.filter(rules.is_member(programme) & is_non_empty("customer_id"))
        .groupBy("customer_id")
        .agg(
            *(F.max(flag).alias(name) for name, flag in offer_flags.items()),
            size(collect_set(when(is_pre_period, col("day")))).alias("visits"),
            count_if(is_baseline).alias("plain_lines"),
            F.sum(when(is_baseline, col("net"))).alias("plain_net"),
            total(when(~is_pre_period, col("net")), "double").alias("later_net"),
        )
        .filter(col("visits") > 0)
    )
    prior_entries = ledger.filter(col("day") < sales.agg(F.min("day")).scalar())
    history = (
        get_member_entries(prior_entries)
        .groupBy(rtrim("customer_id").alias("customer_id"))
        .agg(
            size(collect_set("day")).alias("past_visits"),
            F.sum(when(rules.is_accrual(), col("net"))).alias("past_net"),
            count_if(rules.is_redemption()).alias("past_redemptions"),
        )
    )
    log_covariates = {name: log1p(greatest(name, lit(0))) for name in _COVARIATES}
    return lookup(active_members, history, ["customer_id"]).withColumns(log_covariates)


def weighted_difference(df: DataFrame, spend: Column, *keys: str) -> DataFrame:
    """Compare ``spend`` between rows with ``treated`` 1 and 0, grouped by ``keys``.

    ``raw_difference`` uses unweighted means; ``uplift`` weights them by the ``weight`` column.
    """
    weight = col("weight")
    mean = share(F.sum(weight * spend), F.sum(weight))
    partial_sum_squares = F.sum((weight * spend) ** 2) - 2 * mean * F.sum(
        weight**2 * spend
    )
    variance = share(
        partial_sum_squares + mean**2 * F.sum(weight**2), F.sum(weight) ** 2
    )
    arms = df.groupBy(*keys, "treated").agg(
        count("*").alias("members"),
        avg(spend).alias("plain_mean"),
        mean.alias("mean"),
        greatest(variance, lit(0.0)).alias("variance"),
    )

    def get_stat(treated: int, column: str) -> Column:
        return F.max(when(col("treated") == treated, col(column)))

    uplift = get_stat(1, "mean") - get_stat(0, "mean")
    std_error = sqrt(get_stat(1, "variance") + get_stat(0, "variance"))
    return arms.groupBy(*keys).agg(
        coalesce_zero(get_stat(1, "members")).alias("takers"),
        coalesce_zero(get_stat(0, "members")).alias("others"),
        (get_stat(1, "plain_mean") - get_stat(0, "plain_mean")).alias("raw_difference"),
        get_stat(1, "mean").alias("taker_spend"),
        get_stat(0, "mean").alias("comparable_spend"),
        uplift.alias("uplift"),
        std_error.alias("standard_error"),
        (uplift - 1.96 * std_error).alias("uplift_low"),
        (uplift + 1.96 * std_error).alias("uplift_high"),
    )


def _with_overlap_weights(members: DataFrame, offer: str) -> DataFrame:
    return (
        fit_logistic(members, _COVARIATES, offer)
        .transform(members)
        .select(
            lit(offer).alias("offer"),
            col(offer).alias("treated"),
            F.abs(col(offer) - col("probability")).alias("weight"),
            "later_net",
        )
    )


def estimate_offer_uplift(
    members: DataFrame, tail_fraction: float = 0.005
) -> DataFrame:
    """Estimate each offer's uplift in later net spend per member, with a 95% confidence interval.

    The main estimates use spend as recorded. The ``winsorised_`` columns clip it for the top and
    bottom ``tail_fraction`` of members. A large gap between the two means outliers drive the
    result: either the offer works on the biggest spenders, or an amount was mistyped.
    """
    members = materialize(members)
    low, high = members.approxQuantile(
        "later_net", [tail_fraction, 1 - tail_fraction], tail_fraction / 100
    ) or (0.0, 0.0)
    fit_jobs = (partial(_with_overlap_weights, members, offer) for offer in OFFERS)
    weighted = stack(*run_concurrently(members.sparkSession, *fit_jobs))
    spend = col("later_net")

    clipped_spend = least(greatest(spend, lit(low)), lit(high))
    estimate_cols = (
        "raw_difference",
        "uplift",
        "standard_error",
        "uplift_low",
        "uplift_high",
    )
    winsorised = weighted_difference(weighted, clipped_spend, "offer").select(
        "offer", *(col(name).alias(f"winsorised_{name}") for name in estimate_cols)
    )
    return weighted_difference(weighted, spend, "offer").join(winsorised, "offer")
