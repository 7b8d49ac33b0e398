"""Shared helpers for reports on the stored ledger.

Reruns have appended some days more than once, so entries are deduplicated before amounts are
summed. They are then aggregated to one row per member and day before any window function runs,
which bounds even the busiest account's partition by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillpoints.functions.money import MILLI_TYPE, total


def get_member_entries(ledger: DataFrame) -> DataFrame:
    """Return deduplicated ledger entries with a non-null ``customer_id``."""
    return ledger.filter(col("customer_id").isNotNull()).distinct()


def point_sum_aggs() -> list[Column]:
    """Return sum expressions for ``points_accrued`` and ``points_redeemed``, with nulls as 0."""
    return [
        total("points_accrued", MILLI_TYPE).alias("points_accrued"),
        total("points_redeemed").alias("points_redeemed"),
    ]


def net_points_change() -> Column:
    """Return points accrued minus points redeemed, for rows aggregated with `point_sum_aggs`."""
    return (col("points_accrued") - col("points_redeemed")).cast(MILLI_TYPE)


def aggregate_daily_member_points(ledger: DataFrame) -> DataFrame:
    """Sum points accrued and redeemed per member and day, across all chains."""
    return (
        get_member_entries(ledger).groupBy("customer_id", "day").agg(*point_sum_aggs())
    )


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery usable in any DataFrame."""
    return df.agg(agg_expr).scalar()
