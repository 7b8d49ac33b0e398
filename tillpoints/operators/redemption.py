"""Convert confirmed loyalty discounts into redemption entries that sum to the control total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from tillpoints.functions import rules
from tillpoints.functions.codes import is_flag_set
from tillpoints.functions.days import day_to_month
from tillpoints.functions.money import (
    MILLI_TYPE,
    MONEY_TYPE,
    coalesce_zero,
    rounded_ratio,
    total,
)
from tillpoints.operators.joins import lookup_stores, join_calendar, stack
from tillpoints.operators.keys import CHAIN_DAY_KEY, ENTRY_KEY
from tillpoints.programme import REDEMPTION_ENTRY, Programme
from tillpoints.sources import schemas


def control_amounts(
    control_sales: DataFrame,
    dim_day: DataFrame,
    dim_store: DataFrame,
    calendar: DataFrame,
    programme: Programme,
) -> DataFrame:
    """Return the warehouse's loyalty amounts by store, for days in both ``dim_day`` and the calendar."""
    known_days = calendar.join(dim_day, col("day") == col("day_key"), "left_semi")
    chain_code = rules.chain_code_by_key(programme).alias("chain_code")
    stores = dim_store.select("store_key", "store_code", chain_code).dropna(
        subset="chain_code"
    )
    amounts = join_calendar(control_sales, known_days, "day_key")
    return lookup_stores(amounts, stores, "store_key", "inner").select(
        "chain_code",
        col("day_key").try_cast("int").alias("day"),
        "store_code",
        "loyalty_amount",
    )


def control_totals(amounts: DataFrame) -> DataFrame:
    """Return the expected redemption total per chain and day. The warehouse stores it as negative."""
    control_total = (-F.sum("loyalty_amount")).cast(MONEY_TYPE)
    return amounts.groupBy(CHAIN_DAY_KEY).agg(control_total.alias("control_total"))


def day_totals(
    lines: DataFrame, control_totals_df: DataFrame, programme: Programme
) -> DataFrame:
    """Return the valid line count, ``basis`` and ``control_total`` per chain and day.

    The allocation basis is the loyalty discount of the valid enriched lines, net of tax.
    """
    net_discount = rules.statutory_net("loyalty_discount", programme).alias(
        "statutory_net"
    )
    return (
        stack(
            lines.filter(is_flag_set("is_valid")).select(*CHAIN_DAY_KEY, net_discount),
            control_totals_df,
        )
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            count("statutory_net").alias("valid_lines"),
            total("statutory_net", MONEY_TYPE).alias("basis"),
            F.max("control_total").alias("control_total"),
        )
    )


def allocate_control_totals(
    lines: DataFrame, daily_totals: DataFrame, programme: Programme
) -> DataFrame:
    """Prorate each day's control total across its valid enriched lines by discount net of tax.

    Other lines get 0, as do all lines of a day without a control total or with a zero basis.
    Rounding residue is not redistributed. The `day_totals` are broadcast: they have one row per
    chain and calendar day, regardless of the number of lines.
    """
    allocation = rounded_ratio(
        col("statutory_net") * col("control_total"), col("basis")
    )
    return (
        lines.withColumn(
            "statutory_net", rules.statutory_net("loyalty_discount", programme)
        )
        .join(broadcast(daily_totals.drop("valid_lines")), CHAIN_DAY_KEY, "left")
        .withColumns(
            {
                "basis": coalesce_zero("basis").cast(MONEY_TYPE),
                "allocated_discount": coalesce_zero(
                    when(is_flag_set("is_valid"), allocation)
                ).cast(MILLI_TYPE),
            }
        )
    )


def is_redeemed() -> Column:
    """Return a predicate for published lines. Campaign lines get an allocation but are not published."""
    return is_flag_set("is_valid") & ~is_flag_set("is_campaign")


def redemption(allocated_lines: DataFrame, programme: Programme) -> DataFrame:
    """Aggregate the discount and spent points of redeemed lines into redemption entries."""
    net = F.sum("net").cast(MONEY_TYPE)
    return (
        allocated_lines.filter(is_redeemed())
        .groupBy(ENTRY_KEY)
        .agg(
            F.sum("loyalty_discount").cast(MONEY_TYPE).alias("discount_gross"),
            F.sum("allocated_discount").cast(MILLI_TYPE).alias("discount_net"),
            F.sum("points_spent").alias("points_redeemed"),
            net.alias("net"),
            rules.identified_net(net, programme).alias("net_identified"),
        )
        .withColumns(
            {"month": day_to_month("day"), "entry_type": lit(REDEMPTION_ENTRY)}
        )
        .select(schemas.REDEMPTION.names)
    )
