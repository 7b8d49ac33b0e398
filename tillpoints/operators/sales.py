"""Sales feed transformations for a close: active products, ticket lines and earned points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag, is_flag_set
from tillpoints.functions.days import day_to_month
from tillpoints.functions.money import (
    MILLI_TYPE,
    MONEY_TYPE,
    coalesce_zero,
    share,
    sum_of_ratios,
)
from tillpoints.operators.joins import lookup
from tillpoints.operators.key_sets import KeySubset
from tillpoints.operators.keys import (
    ENTRY_KEY,
    LINE_KEY,
    PRODUCT_DAY_KEY,
    TICKET_LINE_COLUMNS,
)
from tillpoints.operators.partitions import Partitioner, by_store_ticket
from tillpoints.programme import ACCRUAL_ENTRY, Programme
from tillpoints.sources import schemas


def sold_products(
    sales: DataFrame,
    products: DataFrame,
    programme: Programme,
    is_grouped: bool = False,
) -> DataFrame:
    """Return the products sold per chain and day, with an ``is_active`` flag.

    Only active products, those in the product master and bought by a member, earn or redeem points.
    Set ``is_grouped`` to skip a shuffle if the sales already have one row per product and day.
    """
    sold_df = sales.select(
        *PRODUCT_DAY_KEY, to_flag(rules.is_member(programme)).alias("has_member")
    )
    if not is_grouped:
        sold_df = sold_df.groupBy(PRODUCT_DAY_KEY).agg(
            F.max("has_member").alias("has_member")
        )
    master_df = (
        products.select("product_code").distinct().withColumn("is_mastered", lit(1))
    )
    is_active = to_flag(is_flag_set("has_member") & is_flag_set("is_mastered")).alias(
        "is_active"
    )
    return sold_df.join(master_df, "product_code", "left").select(
        *PRODUCT_DAY_KEY, is_active
    )


def filter_active_products(sales: DataFrame, inactive_keys: KeySubset) -> DataFrame:
    """Filter sales to active products by excluding the much smaller set of ``inactive_keys``."""
    flagged_df = inactive_keys.mark(
        sales.filter(col("product_code").isNotNull()), "_inactive"
    )
    return flagged_df.filter(~is_flag_set("_inactive")).select(sales.columns)


def flag_active_products(df: DataFrame, inactive_df: DataFrame) -> DataFrame:
    """Add a 0/1 ``is_active`` flag to sales rows, using the same rule as `filter_active_products`."""
    joined_df = lookup(
        df, inactive_df.withColumn("_inactive", lit(True)), PRODUCT_DAY_KEY
    )
    is_active = to_flag(col("product_code").isNotNull() & col("_inactive").isNull())
    return joined_df.select(*df.columns, is_active.alias("is_active"))


def line_sums(
    sales: DataFrame, programme: Programme, partitioner: Partitioner = by_store_ticket
) -> DataFrame:
    """Sum the amounts and count ``sales_rows`` per ticket and product, including inactive products.

    ``loyalty_discount`` is the discount paid for with points, and ``ticket_points`` is what the whole
    ticket earns. The result keeps the partitioning from ``partitioner``, so later steps need no shuffle.
    """
    discount = col("discount")
    loyalty_discount = when(rules.is_loyalty_promo(programme), discount).when(
        discount.isNotNull(), 0
    )
    points = to_flag(rules.is_member(programme)) * rules.calculate_earned_points(
        col("ticket_total"), programme
    )
    return (
        partitioner(sales)
        .groupBy(TICKET_LINE_COLUMNS)
        .agg(
            *(
                F.sum(name).cast(MONEY_TYPE).alias(name)
                for name in ("gross", "net", "margin", "discount")
            ),
            F.sum("quantity").cast(MILLI_TYPE).alias("quantity"),
            F.sum(loyalty_discount).cast(MONEY_TYPE).alias("loyalty_discount"),
            points.alias("ticket_points"),
            count("*").alias("sales_rows"),
        )
    )


def ticket_lines(
    sales: DataFrame,
    inactive_keys: KeySubset,
    programme: Programme,
    partitioner: Partitioner = by_store_ticket,
) -> DataFrame:
    """Return `line_sums` for active products, with each ticket's points prorated across its lines.

    ``points_earned`` is the line's unrounded share of ``ticket_points``, weighted by ``gross_share``.
    """
    gross_share = share(col("gross"), col("ticket_total"))
    return line_sums(
        filter_active_products(sales, inactive_keys), programme, partitioner
    ).select(
        *TICKET_LINE_COLUMNS,
        day_to_month("day").alias("month"),
        "gross",
        "net",
        "margin",
        "quantity",
        "discount",
        "loyalty_discount",
        rules.identified_net(col("net"), programme).alias("net_identified"),
        "ticket_points",
        gross_share.alias("gross_share"),
        (col("ticket_points") * gross_share).alias("points_earned"),
    )


def campaign_discounts(sales: DataFrame, programme: Programme) -> DataFrame:
    """Sum the campaign discount per ticket and product, including inactive products."""
    return (
        sales.filter(rules.is_campaign(programme))
        .groupBy(LINE_KEY)
        .agg(F.sum("discount").cast(MONEY_TYPE).alias("campaign_discount"))
    )


def sum_points() -> Column:
    """Return an aggregate expression that sums the exact points of ticket lines before rounding."""
    return sum_of_ratios(col("ticket_points") * col("gross"), col("ticket_total"))


def points_due(programme: Programme) -> Column:
    """Aggregate a ticket's sales rows to the points earned on its largest total, or 0 if no member."""
    points = rules.calculate_earned_points(F.max("ticket_total"), programme)
    return coalesce_zero(when(bool_or(rules.is_member(programme)), points))


def accrual(lines: DataFrame, programme: Programme) -> DataFrame:
    """Aggregate ticket lines into accrual entries, including anonymous lines (with 0 points).

    Lines that differ only in card or ticket total are merged into one entry if their net is equal.
    ``line_count`` is the number of lines in each entry, which the audit sums.
    """
    net = F.sum("net").cast(MONEY_TYPE)
    return (
        lines.groupBy(*ENTRY_KEY, col("net").alias("line_net"))
        .agg(
            net.alias("net"),
            rules.identified_net(net, programme).alias("net_identified"),
            coalesce_zero(sum_points()).cast(MILLI_TYPE).alias("points_accrued"),
            count("*").alias("line_count"),
        )
        .withColumns({"month": day_to_month("day"), "entry_type": lit(ACCRUAL_ENTRY)})
        .select(schemas.ACCRUAL.names)
    )
