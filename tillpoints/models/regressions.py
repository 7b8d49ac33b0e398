"""Closed-form least-squares regressions, computed from sums so one aggregation fits every group."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import is_non_empty
from tillpoints.functions.money import MONEY_TYPE, share, total
from tillpoints.operators.keys import CHAIN_DAY_KEY
from tillpoints.programme import Programme


def estimate_control_totals(
    sales: DataFrame, control_totals: DataFrame, programme: Programme
) -> DataFrame:
    """Estimate each day's control total in proportion to the feed's loyalty discounts.

    Each chain's ``slope`` is fitted through the origin on the days that have a control total.
    """
    discount = when(col("control_total").isNotNull(), col("feed_discount"))
    chain_window = Window.partitionBy("chain_code")
    slope = share(
        F.sum(discount * col("control_total")).over(chain_window),
        F.sum(discount * discount).over(chain_window),
    )
    return (
        sales.filter(rules.is_loyalty_promo(programme))
        .groupBy(CHAIN_DAY_KEY)
        .agg(total("discount", MONEY_TYPE).alias("feed_discount"))
        .join(control_totals, CHAIN_DAY_KEY, "left")
        .withColumn("slope", slope)
        .withColumn("estimated_total", col("slope") * col("feed_discount"))
    )


def price_elasticity(
    sales: DataFrame, min_lines: int = 30, min_price_ratio: Decimal = Decimal("1.05")
) -> DataFrame:
    """Regress log quantity on log price for each product with enough lines and price variation."""
    gross = col("gross")
    quantity = col("quantity")
    log_quantity = log(quantity)
    log_price = log(share(gross, quantity))
    price_struct = struct((gross / quantity).alias("price"), gross, quantity)

    def zero_if_negligible(estimate: Column) -> Column:
        return when(F.abs(estimate) < 1e-6, 0.0).otherwise(estimate)

    valid_sales = sales.filter(
        is_non_empty("product_code") & (gross > 0) & (quantity > 0)
    )
    coefficients = valid_sales.groupBy("product_code").agg(
        count("*").alias("line_count"),
        zero_if_negligible(regr_slope(log_quantity, log_price)).alias("elasticity"),
        zero_if_negligible(regr_intercept(log_quantity, log_price)).alias("intercept"),
    )
    # Min/max on a struct forces a sort-based aggregation, so deduplicate its input first.
    price_ranges = (
        valid_sales.select("product_code", gross, quantity)
        .distinct()
        .groupBy("product_code")
        .agg(
            F.max(price_struct).alias("dearest"), F.min(price_struct).alias("cheapest")
        )
    )
    fitted = coefficients.join(price_ranges, "product_code")
    # Unit prices are fractions, so cross-multiply to compare them exactly.
    scaled_max = col("dearest.gross") * col("cheapest.quantity")
    scaled_min = col("cheapest.gross") * col("dearest.quantity")
    numerator, denominator = min_price_ratio.as_integer_ratio()
    has_enough_data = (col("line_count") >= min_lines) & (
        scaled_max * denominator >= scaled_min * numerator
    )
    return fitted.filter(has_enough_data).drop("dearest", "cheapest")
