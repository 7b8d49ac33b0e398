"""Consistency checks within and between the sales and till feeds.

``scans`` may be raw product scans or a snapshot, since duplicates do not affect these results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    left,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from tillpoints.functions.codes import is_non_empty, is_flag_set
from tillpoints.functions.days import ticket_minute
from tillpoints.functions.money import coalesce_zero, total
from tillpoints.operators.joins import stack
from tillpoints.operators.keys import CHAIN_DAY_KEY, LINE_KEY, TICKET_KEY
from tillpoints.operators.partitions import repartition_by_keys
from tillpoints.operators.reconcile import TILL_MEASURES
from tillpoints.operators.sales import points_due
from tillpoints.programme import Programme


def _flag_feed_presence(
    sales: DataFrame, scans: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return one row per key in either feed, with ``in_sales`` and ``in_till`` flags."""
    from_sales = col("from_sales")
    return (
        stack(
            sales.select(*key_columns, lit(True).alias("from_sales")),
            scans.select(*key_columns, lit(False).alias("from_sales")),
        )
        .groupBy(key_columns)
        .agg(
            bool_or(from_sales).alias("in_sales"), bool_or(~from_sales).alias("in_till")
        )
    )


def till_points_variance(
    sales: DataFrame, scans: DataFrame, programme: Programme
) -> DataFrame:
    """Compare till-printed points with points due under the earning rule, per sales ticket."""
    sales_lines = sales.select(
        *TICKET_KEY, "customer_type", "ticket_total", lit(True).alias("is_sold")
    )
    tickets = (
        stack(sales_lines, scans.select(*TICKET_KEY, "points_ticket"))
        .filter(col("ticket_id").isNotNull())
        .groupBy(TICKET_KEY)
        .agg(
            bool_or("is_sold").alias("is_sold"),
            points_due(programme).alias("rule_points"),
            F.max("points_ticket").alias("till_points"),
        )
    )
    variance = col("till_points") - col("rule_points")
    status = (
        when(variance > 0, "over")
        .when(variance < 0, "under")
        .when(variance == 0, "equal")
    )
    return (
        tickets.filter("is_sold")
        .drop("is_sold")
        .withColumns({"variance": variance, "status": status.otherwise("no_till")})
    )


def feed_gaps(sales: DataFrame, scans: DataFrame) -> DataFrame:
    """Count line keys in both feeds or only one, per store and day, to detect missing loads."""
    in_sales = col("in_sales")
    in_till = col("in_till")
    status = (
        when(~bool_or(in_till), "no_till")
        .when(~bool_or(in_sales), "no_sales")
        .when(bool_and(in_sales & in_till), "complete")
        .otherwise("partial")
    )
    return (
        _flag_feed_presence(sales, scans, LINE_KEY)
        .filter(is_non_empty("ticket_id") & is_non_empty("product_code"))
        .groupBy(
            *CHAIN_DAY_KEY, substring_index("ticket_id", "-", 1).alias("store_code")
        )
        .agg(
            count_if(in_sales & in_till).alias("both_keys"),
            count_if(~in_till).alias("sales_only"),
            count_if(~in_sales).alias("till_only"),
            status.alias("status"),
        )
    )


def point_conflicts(scans: DataFrame) -> DataFrame:
    """Find redeemed line keys with conflicting scans, and the points lost by keeping only one."""
    has_evidence = F.max("has_evidence").alias("has_evidence")
    max_points_spent = F.max("points_spent")
    # Scans without a ticket id never count as redemption evidence.
    scans_with_ticket = repartition_by_keys(
        scans.filter(isnotnull("ticket_id")), *TICKET_KEY
    )
    return (
        scans_with_ticket.groupBy(*LINE_KEY, *TILL_MEASURES)
        .agg(has_evidence)
        .groupBy(LINE_KEY)
        .agg(
            has_evidence,
            count("*").alias("version_count"),
            max_points_spent.alias("points_picked"),
            (total("points_spent") - coalesce_zero(max_points_spent)).alias(
                "points_ignored"
            ),
        )
        .filter(is_flag_set("has_evidence") & (col("version_count") > 1))
        .drop("has_evidence")
    )


def clock_drift_matches(
    sales: DataFrame, scans: DataFrame, max_minutes: int = 5
) -> DataFrame:
    """Match each sales-only ticket to the nearest till-only ticket within ``max_minutes``.

    The two ids must differ only in their HHmm suffix; ties go to the earlier till ticket.
    The window is partitioned by id prefix, so each partition has at most one row per minute.
    """
    unmatched = (
        _flag_feed_presence(sales, scans, TICKET_KEY)
        .filter(col("in_sales") != col("in_till"))
        .withColumn("minute", ticket_minute("ticket_id"))
    )
    id_prefix = left("ticket_id", length("ticket_id") - 4)
    minute_window = Window.partitionBy(*CHAIN_DAY_KEY, id_prefix).orderBy("minute")
    till_ticket = when(col("in_till"), struct("minute", "ticket_id"))
    earlier, later = col("earlier"), col("later")
    later_is_nearer = (
        later["minute"] - col("minute") < col("minute") - earlier["minute"]
    )
    nearest = when(earlier.isNull() | later_is_nearer, later).otherwise(earlier)
    return (
        unmatched.filter(col("minute").isNotNull())
        .withColumns(
            {
                "earlier": F.max(till_ticket).over(
                    minute_window.rangeBetween(-max_minutes, -1)
                ),
                "later": F.min(till_ticket).over(
                    minute_window.rangeBetween(1, max_minutes)
                ),
            }
        )
        .filter(col("in_sales") & nearest.isNotNull())
        .select(
            *TICKET_KEY,
            nearest["ticket_id"].alias("till_ticket_id"),
            (nearest["minute"] - col("minute")).alias("drift_minutes"),
        )
    )
