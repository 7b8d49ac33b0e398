"""Loyalty programme sales and cost analytics by product, store, promotion and earn rate."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    when,
)

from tillpoints.analytics.history import scalar_aggregate, point_sum_aggs
from tillpoints.functions import rules
from tillpoints.functions.codes import rtrim_strings
from tillpoints.functions.days import to_epoch_day, day_to_month
from tillpoints.functions.money import (
    MILLI_TYPE,
    MONEY_TYPE,
    share,
    total,
    integer_divide,
)
from tillpoints.operators.daily_keys import DailyKeySet
from tillpoints.operators.joins import lookup_dimension, lookup_stores
from tillpoints.operators.keys import CHAIN_DAY_KEY, TICKET_KEY
from tillpoints.operators.ranking import with_running_totals
from tillpoints.programme import Programme


def _build_label_lookup(
    master_df: DataFrame, code_col: str, label_col: str
) -> DataFrame:
    """Return one label per code in a master table, using the minimum label for duplicate codes."""
    return (
        rtrim_strings(master_df)
        .groupBy(code_col)
        .agg(F.min(label_col).alias(label_col))
    )


def loyalty_cube(
    ledger: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales, discounts and points by month, region and category, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4 for month, 2 for region and 1 for category. Entries
    are pre-aggregated at the finest grain, so the cube expands the aggregates instead of raw rows.
    """
    regions = _build_label_lookup(stores, "store_code", "region")
    categories = _build_label_lookup(products, "product_code", "category")
    entries = lookup_dimension(
        rtrim_strings(ledger.distinct()), categories, "product_code"
    )
    entries = lookup_stores(entries, regions, "store_code")
    aggs = [
        total("entry_count").alias("entry_count"),
        total("net_sales", MONEY_TYPE).alias("net_sales"),
        total("discount_net", MILLI_TYPE).alias("discount_net"),
        *point_sum_aggs(),
    ]
    dimensions = ["month", "region", "category"]
    measures = {
        "entry_count": lit(1),
        "net_sales": when(rules.is_accrual(), col("net")),
    }
    pre_aggregated_df = entries.withColumns(measures).groupBy(dimensions).agg(*aggs)
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    return (
        pre_aggregated_df.cube(dimensions)
        .agg(rolled_up, *aggs)
        .select("rolled_up", *pre_aggregated_df.columns)
    )


def top_redeemed_products(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by points redeemed for each chain and month.

    Spark applies the limit within each task before shuffling for the ranking window.
    """
    rank_window = Window.partitionBy("chain_code", "month").orderBy(
        desc("points_redeemed"), "product_code"
    )
    aggs = {
        "points_redeemed": total("points_redeemed"),
        "discount_net": total("discount_net", MILLI_TYPE),
        "member_count": count_distinct("customer_id"),
    }
    return (
        ledger.filter(rules.is_redemption())
        .distinct()
        .groupBy("chain_code", "month", "product_code")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .filter(col("points_redeemed") > 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("chain_code", "month", "position", "product_code", *aggs)
    )


def product_abc(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes by the cumulative share of points issued on higher-ranked products."""
    points = col("points_accrued")
    issued_df = (
        ledger.distinct()
        .groupBy("product_code")
        .agg(*point_sum_aggs())
        .filter(points > 0)
    )
    ranked_df = with_running_totals(
        issued_df,
        [points.desc(), "product_code"],
        {"position": lit(1), "so_far": points},
    )
    preceding_points = col("so_far") - points
    total_points = col("everything")
    abc_class = (
        when(preceding_points * 100 < total_points * a_percent, "A")
        .when(preceding_points * 100 < total_points * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.withColumn(
        "everything", scalar_aggregate(ranked_df, F.sum(points))
    ).select(
        "product_code",
        "points_accrued",
        "position",
        share(col("so_far"), total_points).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def identified_share_trend(ledger: DataFrame) -> DataFrame:
    """Compute members' share of each store's net sales, daily and over a rolling 28-day window."""
    store_key = ["chain_code", "store_code"]
    window_28d = (
        Window.partitionBy(store_key).orderBy(to_epoch_day("day")).rangeBetween(-27, 0)
    )
    net = col("net")
    net_identified = col("net_identified")
    return (
        ledger.filter(rules.is_accrual() & col("store_code").isNotNull())
        .distinct()
        .groupBy(*store_key, "day")
        .agg(
            total(net, MONEY_TYPE).alias("net"),
            total(net_identified, MONEY_TYPE).alias("net_identified"),
        )
        .withColumns(
            {
                "identified_share": share(net_identified, net),
                "share_28d": share(
                    F.sum(net_identified).over(window_28d), F.sum(net).over(window_28d)
                ),
            }
        )
    )


def earn_rate_comparison(
    sales: DataFrame, amounts_per_point: Sequence[Decimal], programme: Programme
) -> DataFrame:
    """Compute the points members' tickets would earn, and their cost, at alternative earn rates."""
    tickets = (
        sales.filter(col("ticket_id").isNotNull())
        .groupBy(TICKET_KEY)
        .agg(
            when(bool_or(rules.is_member(programme)), F.max("ticket_total")).alias(
                "amount"
            )
        )
        .filter(col("amount").isNotNull())
    )
    rates = array(*(lit(amount).cast(MONEY_TYPE) for amount in amounts_per_point))
    points = integer_divide(col("amount"), col("amount_per_point"))
    return (
        tickets.withColumn("amount_per_point", explode(rates))
        .groupBy("chain_code", day_to_month("day").alias("month"), "amount_per_point")
        .agg(
            count("*").alias("ticket_count"),
            count_if(points == 0).alias("zero_point_tickets"),
            F.sum(points).alias("points_issued"),
            rules.money_value(F.sum(points), programme)
            .cast(MONEY_TYPE)
            .alias("points_cost"),
        )
    )


def promotion_margins(sales: DataFrame, programme: Programme) -> DataFrame:
    """Aggregate sales, discount and margin by chain, month and promotion type."""
    promo_kind = (
        when(rules.is_loyalty_promo(programme), "loyalty")
        .when(rules.is_campaign(programme), "campaign")
        .when(~col("promo_code").isin("", "0"), "other")
        .otherwise("none")
    )
    member_id = when(rules.is_member(programme), col("customer_id"))
    group_cols = ["chain_code", "month", "promo_kind"]
    aggs = [
        total(name, MONEY_TYPE).alias(name)
        for name in ("gross", "net", "discount", "margin")
    ]
    # Two distinct counts expand the input threefold, so pre-aggregate lines to ticket level.
    return (
        sales.withColumns(
            {
                "month": day_to_month("day"),
                "promo_kind": promo_kind,
                "member": member_id,
            }
        )
        .groupBy(*group_cols, "ticket_id", "member")
        .agg(*aggs)
        .groupBy(group_cols)
        .agg(
            count_distinct("ticket_id").alias("ticket_count"),
            count_distinct("member").alias("member_count"),
            *aggs,
        )
        .withColumn("margin_rate", share(col("margin"), col("net")))
    )


def redemption_baskets(sales: DataFrame, programme: Programme) -> DataFrame:
    """Aggregate loyalty-promotion tickets by chain and day, split into promoted and other sales.

    Shows whether the rest of the basket covers the cost of the reward. The ticket keys are too
    large to broadcast, so a Bloom filter prunes other tickets' lines before the shuffle.
    """
    is_loyalty = rules.is_loyalty_promo(programme)
    ticket_keys = sales.filter(is_loyalty).select(TICKET_KEY).distinct()
    ticket_key_set = DailyKeySet(ticket_keys, TICKET_KEY, may_broadcast=False)

    def build_aggs(prefix: str, condition: Column) -> list[Column]:
        amounts = {
            f"{prefix}_{name}": when(condition, col(name)) for name in ("net", "margin")
        }
        totals = (
            total(amount, MONEY_TYPE).alias(name) for name, amount in amounts.items()
        )
        return [count_if(condition).alias(f"{prefix}_lines"), *totals]

    by_chain_day = ticket_key_set.matching(sales).groupBy(CHAIN_DAY_KEY)
    return by_chain_day.agg(
        count_distinct("ticket_id").alias("tickets"),
        *build_aggs("loyalty", is_loyalty),
        *build_aggs("other", ~is_loyalty.eqNullSafe(True)),
    )
