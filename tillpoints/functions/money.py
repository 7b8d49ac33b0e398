"""Exact arithmetic on money and points.

Spark reduces the scale to as low as six when dividing high-precision decimals, and a double cannot
represent a rounding tie such as 0.0005. Either would change the last digit of a published figure,
so quotients are computed by integer division and rounded once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

MONEY_TYPE = "decimal(18,2)"
MILLI_TYPE = "decimal(18,3)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value)).cast(data_type)


def integer_divide(numerator: Column, denominator: Column | Decimal | int) -> Column:
    """Return the quotient truncated toward zero, as a bigint; null if the denominator is 0."""
    denominator = lit(denominator)
    return call_function("div", numerator, when(denominator != 0, denominator))


def rounded_ratio(numerator: Column, denominator: Column | Decimal) -> Column:
    """Return the quotient rounded to three decimal places; null if the denominator is 0.

    Rounding depends only on the fourth decimal place, so truncating after it is exact.
    """
    ten_thousandths = integer_divide(numerator * 10000, denominator)
    return (ten_thousandths * lit(Decimal("0.0001"))).cast(MILLI_TYPE)


def sum_of_ratios(numerator: Column, denominator: Column) -> Column:
    """Sum the per-row quotients of two money columns, then round to three decimal places.

    Each quotient is split into whole thousandths, which sum exactly, and a fractional part with 20
    decimal places. Rounding the fractions' sum to 18 places restores ties such as 1/3 + 1/6.
    Rows with a null or a zero denominator are skipped; the result is null if no rows remain.
    """
    thousandths = integer_divide(numerator * 1000, denominator).cast("decimal(18,0)")
    remainder = (numerator * 1000 - thousandths * denominator).cast(MONEY_TYPE)
    fraction_sum = F.sum(try_divide(remainder, denominator)).cast("decimal(36,18)")
    rounded = (F.sum(thousandths).cast("decimal(18,0)") + fraction_sum).cast(
        "decimal(18,0)"
    )
    return (rounded * lit(Decimal("0.001"))).cast(MILLI_TYPE)


def share(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a double, for reporting; null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
