"""Kaplan-Meier estimate of time to redemption and breakage (points that are never redeemed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
)

from tillpoints.analytics.history import (
    aggregate_daily_member_points,
    scalar_aggregate,
    net_points_change,
)
from tillpoints.functions.days import to_epoch_day
from tillpoints.functions.money import MILLI_TYPE, coalesce_zero, share, total
from tillpoints.operators.joins import stack
from tillpoints.session import materialize


def split_point_lots(ledger: DataFrame) -> DataFrame:
    """Split members' ``points`` into segments, each with one ``age_days`` and ``is_used`` value.

    A daily net credit opens a lot, and a daily net debit consumes earlier lots in FIFO order; any
    uncovered debit is ignored. Credits and debits are treated as intervals over the member's
    cumulative points, and each interval end is a segment boundary. This gives no more segments
    than member-days and avoids a sequential replay.
    """
    change = net_points_change()
    member_window = Window.partitionBy("customer_id")
    by_date = member_window.orderBy("date")
    by_end_desc = member_window.orderBy(desc("end"))
    total_credited = F.sum(greatest(change, lit(0))).over(by_date)
    # Cumulative uncovered debits equal the largest deficit of the raw running balance so far.
    uncovered = -least(F.min("balance").over(by_date), lit(0))
    total_used = total_credited - col("balance") - uncovered
    boundaries = (
        aggregate_daily_member_points(ledger)
        .filter(change != 0)
        .withColumn("date", to_epoch_day("day"))
        .withColumn("balance", F.sum(change).over(by_date))
        .withColumn(
            "end",
            when(change > 0, total_credited).otherwise(total_used).cast(MILLI_TYPE),
        )
    )
    credit_date = F.min(when(change > 0, col("date"))).over(by_end_desc)
    debit_date = F.min(when(change < 0, col("date"))).over(by_end_desc)
    last_date = to_epoch_day(scalar_aggregate(ledger, F.max("day")))
    segments = boundaries.select(
        "customer_id",
        (col("end") - coalesce_zero(lead("end").over(by_end_desc)))
        .cast(MILLI_TYPE)
        .alias("points"),
        (coalesce(debit_date, last_date) - credit_date).alias("age_days"),
        debit_date.isNotNull().alias("is_used"),
    )
    return segments.filter(col("points") > 0)


def breakage_curve(ledger: DataFrame) -> DataFrame:
    """Return the points at risk, points used and unused share for each age in days.

    Unused points are right-censored at their current age, so recent accruals are not counted as
    breakage. The final windows run in a single partition, over one row per day of the ledger's
    date range.
    """
    points_by_age = materialize(
        split_point_lots(ledger)
        .groupBy("age_days", "is_used")
        .agg(total("points", MILLI_TYPE).alias("points"))
    )
    age_range = points_by_age.agg(sequence(lit(0), F.max("age_days")).alias("ages"))
    age_groups = stack(
        points_by_age, age_range.select(explode("ages").alias("age_days"))
    ).groupBy("age_days")
    at_risk = F.sum("points").over(Window.orderBy(desc("age_days"))).cast(MILLI_TYPE)
    survival_rate = share(
        col("points_at_risk") - col("points_used"), col("points_at_risk")
    )
    return (
        age_groups.agg(
            total("points", MILLI_TYPE).alias("points"),
            total(when(col("is_used"), col("points")), MILLI_TYPE).alias("points_used"),
        )
        .select("age_days", at_risk.alias("points_at_risk"), "points_used")
        .withColumn(
            "unused_share", product(survival_rate).over(Window.orderBy("age_days"))
        )
    )
