"""Diagnostic views that explain a close's output but do not feed the ledger or the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    when,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import is_flag_set, line_key_text
from tillpoints.functions.days import day_to_month, ticket_day
from tillpoints.functions.money import (
    MILLI_TYPE,
    MONEY_TYPE,
    coalesce_zero,
    rounded_ratio,
    total,
)
from tillpoints.operators.joins import lookup, join_calendar, stack
from tillpoints.operators.key_sets import KeySubset
from tillpoints.operators.keys import (
    LINE_KEY,
    PRODUCT_DAY_KEY,
    TICKET_KEY,
    TICKET_LINE_COLUMNS,
)
from tillpoints.operators.partitions import null_ticket_salt
from tillpoints.operators.redemption import is_redeemed
from tillpoints.operators.sales import sum_points
from tillpoints.programme import Programme


def net_discounts(
    lines: DataFrame, campaign_lines: DataFrame, programme: Programme
) -> DataFrame:
    """Compute each ticket line's loyalty and campaign discounts net of tax, using two methods.

    The *effective* figures use the line's own rounded ``tax_share``, which is a fraction of gross
    (0.153 at a rate of 18%). The *statutory* figures divide by the programme's tax factor.
    """
    campaign_flags = campaign_lines.withColumn("is_campaign", lit(True))
    campaign_discount = when(col("is_campaign"), col("campaign_discount")).otherwise(0)
    tax_share = rounded_ratio(col("gross") - col("net"), col("gross"))
    with_tax_share = lookup(lines, campaign_flags, LINE_KEY).withColumns(
        {"campaign_discount": campaign_discount, "tax_share": tax_share}
    )

    def effective_net(discount_col: str) -> Column:
        return coalesce_zero(col(discount_col) * (1 - col("tax_share"))).cast(
            MILLI_TYPE
        )

    return with_tax_share.select(
        *TICKET_LINE_COLUMNS,
        "tax_share",
        effective_net("loyalty_discount").alias("loyalty_net_effective"),
        effective_net("campaign_discount").alias("campaign_net_effective"),
        rules.statutory_net("loyalty_discount", programme).alias(
            "loyalty_net_statutory"
        ),
        rules.statutory_net("campaign_discount", programme).alias(
            "campaign_net_statutory"
        ),
    )


def points_value(enriched: DataFrame, programme: Programme) -> DataFrame:
    """Compute the monetary value of the points spent on each enriched line."""
    value = coalesce_zero(rules.money_value(col("points_spent"), programme)).cast(
        MILLI_TYPE
    )
    return enriched.select(
        *TICKET_LINE_COLUMNS, "points_spent", value.alias("points_value")
    )


def redeemed_product_flag(
    lines: DataFrame, facts: DataFrame, sold_products: DataFrame
) -> DataFrame:
    """Flag each ticket line '1' if its product was redeemed in that chain and day, else '0'.

    ``sold_products`` lists the products per chain and day, used to flag lines without shuffling them.
    """
    flag_col = "redeemed_product_flag"
    redeemed = facts.filter(is_redeemed()).select(
        *PRODUCT_DAY_KEY, lit(1).alias(flag_col)
    )
    product_flags = (
        stack(sold_products.select(PRODUCT_DAY_KEY), redeemed)
        .groupBy(PRODUCT_DAY_KEY)
        .agg(F.max(flag_col).alias(flag_col))
    )
    flagged = KeySubset(product_flags, PRODUCT_DAY_KEY, is_flag_set(flag_col)).mark(
        lines.select(TICKET_LINE_COLUMNS), flag_col
    )
    return flagged.withColumn(flag_col, col(flag_col).cast("string"))


def printed_ticket_points(snapshot: DataFrame, active_sales: DataFrame) -> DataFrame:
    """Return the points printed by the till for each ticket included in the close.

    A ticket has one row per distinct ``has_evidence`` and ``points_ticket`` pair among its scans.
    """
    columns = ["chain_code", "day", "month", "store_code", "ticket_id"]
    columns += ["has_evidence", "points_ticket"]
    printed = snapshot.select(columns).distinct()
    active_tickets = active_sales.select(TICKET_KEY).distinct()
    return lookup(printed, active_tickets, TICKET_KEY, "left_semi").select(columns)


def till_traffic(scans: DataFrame) -> DataFrame:
    """Aggregate raw scan counts, redemption scan counts and points spent per store and day."""
    return scans.groupBy("chain_code", "store_code", "day").agg(
        count("*").alias("scan_count"),
        count_if(is_flag_set("has_evidence")).alias("redeeming_scans"),
        total("points_spent").alias("points_spent"),
    )


def _ticket_measures(programme: Programme) -> list[Column]:
    net = F.sum("net").cast(MONEY_TYPE)
    return [
        net.alias("net"),
        rules.identified_net(net, programme).alias("net_identified"),
        *(
            F.sum(name).cast(MONEY_TYPE).alias(name)
            for name in ("margin", "gross", "discount")
        ),
        sum_points().alias("points_earned"),
    ]


def ticket_rollup(enriched: DataFrame, programme: Programme) -> DataFrame:
    """Roll up computed and printed points per ticket, also grouping by line net as accrual does."""
    rolled_up = enriched.groupBy(
        "day",
        "month",
        "chain_code",
        "customer_type",
        "store_code",
        "customer_id",
        "ticket_id",
        "card_number",
        "ticket_points",
        "points_ticket",
        col("net").alias("line_net"),
        null_ticket_salt().alias("_placed"),
    ).agg(*_ticket_measures(programme))
    return rolled_up.drop("_placed")


def ticket_summary(enriched: DataFrame, programme: Programme) -> DataFrame:
    """Return one row per ticket, unless its lines differ in store, customer, card or points."""
    tickets = enriched.groupBy(
        "day",
        "chain_code",
        "store_code",
        "ticket_id",
        "customer_id",
        "customer_type",
        "card_number",
        "ticket_points",
        null_ticket_salt().alias("_placed"),
    ).agg(F.max("points_ticket").alias("points_ticket"), *_ticket_measures(programme))
    return tickets.drop("_placed")


def keys_by_ticket_day(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return distinct line keys whose ticket ID encodes a calendar day, for undated sources."""
    keys = df.select(
        "ticket_id", "product_code", ticket_day("ticket_id").alias("key_day")
    )
    dated_keys = join_calendar(keys.dropna(subset="product_code"), calendar, "key_day")
    return dated_keys.distinct().withColumn("line_key", line_key_text())


def period_index(days: DataFrame) -> DataFrame:
    """Return the distinct months in ``days``, sorted and numbered from 1."""
    months = days.agg(sort_array(collect_set(day_to_month("day"))).alias("months"))
    numbered = months.select(posexplode("months").alias("before", "month"))
    return numbered.select("month", (col("before") + 1).alias("rn"))
