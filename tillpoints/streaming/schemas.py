"""Schemas for tables written only by the streaming jobs."""

from pyspark.sql.types import BooleanType, StructField, StructType

from tillpoints.sources import schemas
from tillpoints.sources.schemas import (
    AMOUNT,
    INT,
    LONG,
    SHOP_TIME,
    TEXT,
    THOUSANDTHS,
    schema_of,
)

SNAPSHOT_BY_SHIFT = StructType([*schemas.SNAPSHOT, StructField("shift", INT)])

TICKET_CREDITS = schema_of(
    chain_code=TEXT,
    day=INT,
    ticket_id=TEXT,
    customer_id=TEXT,
    ticket_total=AMOUNT,
    ticket_points=LONG,
)

_LINE_KEY_FIELDS = {
    "chain_code": TEXT,
    "day": INT,
    "ticket_id": TEXT,
    "product_code": TEXT,
}

LINE_KEY_ARRIVALS = schema_of(
    **_LINE_KEY_FIELDS,
    shift=INT,
    is_sale=BooleanType(),
    points_spent=INT,
    first_at=SHOP_TIME,
    last_at=SHOP_TIME,
)

MATCHES = schema_of(**_LINE_KEY_FIELDS, is_confirmed=INT, points_spent=INT)

HOURLY_COUNTS = schema_of(
    legacy_store_code=TEXT,
    day=INT,
    sale_hour=INT,
    line_count=LONG,
    redemption_lines=LONG,
    points_spent=LONG,
)

SESSIONS = schema_of(
    cashier=TEXT,
    first_scan=SHOP_TIME,
    last_scan=SHOP_TIME,
    line_count=LONG,
    points_spent=LONG,
)

POSTED_BALANCES = schema_of(
    customer_id=TEXT,
    entry_count=LONG,
    points_accrued=THOUSANDTHS,
    points_redeemed=LONG,
    balance=THOUSANDTHS,
    last_day=INT,
)
