"""Programme business rules as expressions over the feeds' trimmed source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillpoints.functions.money import (
    MILLI_TYPE,
    MONEY_TYPE,
    coalesce_zero,
    rounded_ratio,
    integer_divide,
)
from tillpoints.programme import ACCRUAL_ENTRY, REDEMPTION_ENTRY, Programme


def is_member(programme: Programme) -> Column:
    """Return true for lines that belong to an identified member."""
    return col("customer_type") == programme.member_type


def is_loyalty_promo(programme: Programme) -> Column:
    """Return true where ``promo_code`` parses to the loyalty promotion number ('01', not '1A')."""
    code = col("promo_code")
    # A failed cast throws a costly internal exception; the suffix check skips most invalid codes.
    suffix_matches = code.endswith(str(programme.loyalty_promo))
    return suffix_matches & (code.try_cast("int") == programme.loyalty_promo)


def is_campaign(programme: Programme) -> Column:
    """Return true where both the promotion and the product belong to the campaign."""
    has_campaign_promo = col("promo_code").isin(list(programme.campaign_promos))
    return has_campaign_promo & col("product_code").isin(
        list(programme.campaign_products)
    )


def is_promoted(programme: Programme) -> Column:
    """Return true for loyalty or campaign lines, the two promotions that a close reconciles."""
    return is_loyalty_promo(programme) | is_campaign(programme)


def is_redemption_scan(programme: Programme) -> Column:
    """Return true for till scans indicating a redemption: points spent or the loyalty promotion."""
    return (col("points_spent") > 0) | is_loyalty_promo(programme)


def is_accrual() -> Column:
    """Return true for ledger entries that award points."""
    return col("entry_type") == ACCRUAL_ENTRY


def is_redemption() -> Column:
    """Return true for ledger entries that redeem points."""
    return col("entry_type") == REDEMPTION_ENTRY


def chain_code_by_name(programme: Programme) -> Column:
    """Map the store master's ``chain_name`` to its chain code; null if not in the programme."""
    name = col("chain_name")
    return coalesce(
        *(when(name == chain.name, chain.code) for chain in programme.chains)
    )


def chain_code_by_key(programme: Programme) -> Column:
    """Map the warehouse's ``chain_key`` to its chain code; null if not in the programme."""
    key = col("chain_key")
    return coalesce(*(when(key == chain.key, chain.code) for chain in programme.chains))


def remap_store_code(programme: Programme) -> Column:
    """Map a till's ``legacy_store_code`` to the store master code using the first matching rule."""
    code = col("legacy_store_code")
    return coalesce(
        *(
            when(code.startswith(old), new)
            for old, new in programme.store_prefix_remap.items()
        ),
        *(when(code == old, new) for old, new in programme.store_code_remap.items()),
        code,
        lit(programme.missing_store_code),
    )


def calculate_earned_points(ticket_total: Column, programme: Programme) -> Column:
    """Calculate the points earned on a member's ticket; a return reverses the same number."""
    cents, points = (programme.amount_per_point * 100).as_integer_ratio()
    # Integer division on cents is as exact as decimal division, and many times cheaper.
    return integer_divide((ticket_total * (100 * points)).cast("bigint"), cents)


def identified_net(net: Column, programme: Programme) -> Column:
    """Return net sales for members and 0 for non-members."""
    return when(is_member(programme), net).otherwise(0).cast(MONEY_TYPE)


def statutory_net(discount_col: str, programme: Programme) -> Column:
    """Return a discount net of statutory tax; lines where net equals gross are tax-exempt."""
    net_discount = when(
        (col("net") == col("gross")) | (col(discount_col) == 0),
        col(discount_col).cast(MILLI_TYPE),
    ).otherwise(rounded_ratio(col(discount_col), programme.tax_factor))
    return coalesce_zero(net_discount).cast(MILLI_TYPE)


def money_value(points: Column, programme: Programme) -> Column:
    """Return the exact, unrounded monetary value of the points."""
    return points * lit(programme.point_value)
