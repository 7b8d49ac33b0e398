"""Variance reports explaining how a close's discounts and points differ from expected values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, rtrim, when

from tillpoints.functions import rules
from tillpoints.functions.codes import is_flag_set
from tillpoints.functions.days import day_to_month
from tillpoints.functions.money import MILLI_TYPE, MONEY_TYPE, total
from tillpoints.operators.joins import add_match_flag, lookup, stack
from tillpoints.operators.keys import CHAIN_DAY_KEY, LINE_KEY, TICKET_KEY
from tillpoints.operators.redemption import is_redeemed
from tillpoints.operators.sales import flag_active_products, points_due
from tillpoints.programme import Programme


def control_total_bridge(
    allocated_lines: DataFrame, day_totals: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Break down each day's control total into published, withheld and unallocated amounts.

    Campaign lines are allocated a share that is then withheld. ``trading_days`` adds the
    chain-days that have ticket lines but no valid lines and no control total.
    """
    discount = col("allocated_discount")
    daily_summary = (
        stack(
            allocated_lines.select(*CHAIN_DAY_KEY, "is_campaign", discount),
            day_totals,
            trading_days.select(CHAIN_DAY_KEY),
        )
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            F.max("control_total").alias("control_total"),
            total("basis", MONEY_TYPE).alias("basis"),
            total("valid_lines").alias("valid_lines"),
            total(when(~is_flag_set("is_campaign"), discount), MILLI_TYPE).alias(
                "published"
            ),
            total(when(is_flag_set("is_campaign"), discount), MILLI_TYPE).alias(
                "withheld"
            ),
        )
    )
    control_total = col("control_total")
    status = when(control_total.isNull(), "no_control").when(
        col("basis") == 0, "zero_basis"
    )
    return daily_summary.withColumns(
        {
            "unallocated": (control_total - col("published") - col("withheld")).cast(
                MILLI_TYPE
            ),
            "status": status.otherwise("allocated"),
        }
    )


def discount_outcomes(
    sales: DataFrame,
    line_facts: DataFrame,
    inactive_products: DataFrame,
    redeeming_stores: DataFrame,
    programme: Programme,
) -> DataFrame:
    """Aggregate the sales feed's loyalty discounts by chain, day and outcome.

    The outcome of a loyalty-promotion row is ``published`` if it became a redemption, otherwise
    the first matching exclusion reason. ``line_facts`` holds the line facts built by the close.
    """
    promo_sales = sales.filter(rules.is_loyalty_promo(programme))
    lines = lookup(
        promo_sales.select(*LINE_KEY, "store_code", "discount"), line_facts, LINE_KEY
    )
    lines = flag_active_products(lines, inactive_products)
    lines = add_match_flag(
        lines, redeeming_stores, ["chain_code", "store_code"], "can_redeem"
    )
    outcome = (
        when(col("ticket_id").isNull(), "no_ticket")
        .when(~is_flag_set("is_active"), "inactive_product")
        .when(is_redeemed(), "published")
        .when(is_flag_set("is_valid"), "campaign")
        .when(is_flag_set("can_redeem"), "not_scanned")
        .otherwise("store_cannot_redeem")
    )
    return lines.groupBy(*CHAIN_DAY_KEY, outcome.alias("outcome")).agg(
        count("*").alias("line_count"), total("discount", MONEY_TYPE).alias("discount")
    )


def fact_key_gaps(
    ledger: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return ledger totals for store and product codes that get a null key in the fact table."""
    aggregations = [
        total("entry_count").alias("entry_count"),
        total("points_accrued", MILLI_TYPE).alias("points_accrued"),
        total("points_redeemed").alias("points_redeemed"),
        F.max("last_day").alias("last_day"),
    ]
    entries = ledger.withColumns({"entry_count": lit(1), "last_day": col("day")})
    unmatched_dfs = []
    for code_column, dimension in ("store_code", dim_store), (
        "product_code",
        dim_product,
    ):
        ledger_totals = entries.groupBy(rtrim(code_column).alias("code")).agg(
            *aggregations
        )
        dimension_codes = dimension.select(rtrim(code_column).alias("code")).distinct()
        unmatched = ledger_totals.join(dimension_codes, "code", "left_anti")
        unmatched_dfs.append(
            unmatched.select(lit(code_column).alias("column_name"), "*")
        )
    return stack(*unmatched_dfs)


def store_control_variance(
    control_amounts: DataFrame, redemption: DataFrame
) -> DataFrame:
    """Compute the monthly cost that the chain-wide allocation shifts to or from each store."""
    store_day_key = [*CHAIN_DAY_KEY, "store_code"]
    store_control = total(-col("loyalty_amount"), MONEY_TYPE)
    published = total("discount_net", MILLI_TYPE)
    return (
        stack(
            control_amounts.select(*store_day_key, "loyalty_amount"),
            redemption.select(*store_day_key, "discount_net"),
        )
        .groupBy("chain_code", day_to_month("day").alias("month"), "store_code")
        .agg(
            store_control.alias("store_control"),
            published.alias("published"),
            (published - store_control).cast(MILLI_TYPE).alias("variance"),
        )
    )


def points_leakage(
    sales: DataFrame,
    accrual: DataFrame,
    programme: Programme,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Compare points due on member tickets with points posted, per chain and day.

    Dropped lines and products missing from the product master cause under-accrual; duplicate
    lines cause over-accrual. Differences within ``tolerance`` are treated as rounding.
    """
    tickets = (
        stack(
            sales.select(*TICKET_KEY, "customer_type", "ticket_total"),
            accrual.select(*TICKET_KEY, "points_accrued"),
        )
        .filter(col("ticket_id").isNotNull())
        .groupBy(TICKET_KEY)
        .agg(
            bool_or(rules.is_member(programme)).alias("has_member"),
            points_due(programme).alias("due"),
            total("points_accrued", MILLI_TYPE).alias("posted"),
        )
    )
    shortfall = col("due") - col("posted")
    return (
        tickets.filter("has_member")
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            count("*").alias("ticket_count"),
            total("due").alias("points_due"),
            total("posted", MILLI_TYPE).alias("points_posted"),
            total(shortfall, MILLI_TYPE).alias("points_lost"),
            count_if(shortfall > lit(tolerance)).alias("short_tickets"),
            count_if(-shortfall > lit(tolerance)).alias("over_tickets"),
        )
    )
