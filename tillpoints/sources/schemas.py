"""Schema definitions and validation for inputs and stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
THOUSANDTHS = DecimalType(18, 3)
SHOP_TIME = TimestampNTZType()

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, INT: 10, LONG: 19}


class SchemaError(ValueError):
    """Raised when columns or data types do not match the declared schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SALES_LINES = schema_of(
    day=INT,
    chain_code=TEXT,
    store_code=TEXT,
    ticket_id=TEXT,
    customer_id=TEXT,
    customer_type=INT,
    card_number=TEXT,
    product_code=TEXT,
    promo_code=TEXT,
    gross=AMOUNT,
    net=AMOUNT,
    margin=AMOUNT,
    quantity=THOUSANDTHS,
    discount=AMOUNT,
    ticket_total=AMOUNT,
    loaded_at=SHOP_TIME,
)

POS_LINES = schema_of(
    day=INT,
    legacy_store_code=TEXT,
    time=TEXT,
    register=TEXT,
    ticket_number=TEXT,
    product_code=TEXT,
    promo_code=TEXT,
    points_ticket=INT,
    points_spent=INT,
    promo_units=THOUSANDTHS,
    cashier=TEXT,
    raw_ticket_id=TEXT,
    gross=AMOUNT,
    discount=AMOUNT,
    quantity=THOUSANDTHS,
    loaded_at=SHOP_TIME,
)

SNAPSHOT = schema_of(
    day=INT,
    month=INT,
    chain_code=TEXT,
    legacy_store_code=TEXT,
    store_code=TEXT,
    register=TEXT,
    ticket_number=TEXT,
    time=TEXT,
    ticket_id=TEXT,
    product_code=TEXT,
    points_ticket=INT,
    points_spent=INT,
    promo_units=THOUSANDTHS,
    has_evidence=INT,
)

TICKET_LINES = schema_of(
    day=INT,
    chain_code=TEXT,
    store_code=TEXT,
    ticket_id=TEXT,
    customer_id=TEXT,
    customer_type=INT,
    card_number=TEXT,
    ticket_total=AMOUNT,
    product_code=TEXT,
    month=INT,
    gross=AMOUNT,
    net=AMOUNT,
    margin=AMOUNT,
    quantity=THOUSANDTHS,
    discount=AMOUNT,
    loyalty_discount=AMOUNT,
    net_identified=AMOUNT,
    ticket_points=LONG,
    gross_share=DoubleType(),
    points_earned=DoubleType(),
)

PROMOTED_KEYS = schema_of(
    chain_code=TEXT,
    day=INT,
    ticket_id=TEXT,
    product_code=TEXT,
    is_loyalty_promo=INT,
    is_campaign=INT,
    campaign_discount=AMOUNT,
)

_ENTRY_FIELDS = {
    "day": INT,
    "month": INT,
    "chain_code": TEXT,
    "store_code": TEXT,
    "product_code": TEXT,
    "ticket_id": TEXT,
    "customer_id": TEXT,
}

_MEASURE_FIELDS = {
    "discount_gross": AMOUNT,
    "discount_net": THOUSANDTHS,
    "net_identified": AMOUNT,
    "net": AMOUNT,
    "points_redeemed": LONG,
    "points_accrued": THOUSANDTHS,
}

ACCRUAL = schema_of(
    **_ENTRY_FIELDS,
    customer_type=INT,
    entry_type=TEXT,
    net=AMOUNT,
    net_identified=AMOUNT,
    points_accrued=THOUSANDTHS,
    line_count=LONG,
)

REDEMPTION = schema_of(
    **_ENTRY_FIELDS,
    customer_type=INT,
    entry_type=TEXT,
    discount_gross=AMOUNT,
    discount_net=THOUSANDTHS,
    points_redeemed=LONG,
    net=AMOUNT,
    net_identified=AMOUNT,
)

LEDGER = schema_of(**_ENTRY_FIELDS, **_MEASURE_FIELDS, entry_type=TEXT)

FACT = schema_of(
    day_key=INT,
    month_key=INT,
    store_key=LONG,
    product_key=LONG,
    **_MEASURE_FIELDS,
    entry_type=TEXT,
    chain_code=TEXT,
)

DAY_TOTALS = schema_of(
    chain_code=TEXT, day=INT, valid_lines=LONG, basis=AMOUNT, control_total=AMOUNT
)

AUDIT = schema_of(
    chain_code=TEXT,
    snapshot_points=LONG,
    line_count=LONG,
    points_redeemed=LONG,
    discount_gross=AMOUNT,
    discount_net=THOUSANDTHS,
    net_identified=AMOUNT,
    net=AMOUNT,
    points_accrued=THOUSANDTHS,
    zero_basis_days=LONG,
    no_control_days=LONG,
)

DIM_PRODUCT = schema_of(product_key=LONG, product_code=TEXT)

INPUTS = {
    "sales_lines": SALES_LINES,
    "pos_lines": POS_LINES,
    "ledger_history": LEDGER,
    "control_sales": schema_of(day_key=LONG, store_key=LONG, loyalty_amount=AMOUNT),
    "products": schema_of(product_code=TEXT, product_name=TEXT, category=TEXT),
    "stores": schema_of(
        store_code=TEXT,
        store_name=TEXT,
        chain_name=TEXT,
        legacy_store_code=TEXT,
        region=TEXT,
    ),
    "calendar": schema_of(day=LONG),
    "dim_day": schema_of(day_key=LONG),
    "dim_store": schema_of(store_key=LONG, store_code=TEXT, chain_key=INT),
    "dim_product": DIM_PRODUCT,
    "opening_balances": schema_of(
        customer_id=TEXT, chain_code=TEXT, points=THOUSANDTHS
    ),
    "ticket_reviews": schema_of(
        review_id=LONG, ticket_id=TEXT, verdict=TEXT, reviewed_at=SHOP_TIME
    ),
    "offer_members": schema_of(customer_id=TEXT, offer_code=TEXT, arm=TEXT),
    "offer_sales": schema_of(
        sale_id=LONG, day=INT, customer_id=TEXT, offer_code=TEXT, net=AMOUNT
    ),
}


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Return whether casting from ``source`` to ``target`` preserves every value."""
    if source in _INTEGER_DIGITS and target in _INTEGER_DIGITS:
        return _INTEGER_DIGITS[source] <= _INTEGER_DIGITS[target]
    if source in _INTEGER_DIGITS:
        source = DecimalType(_INTEGER_DIGITS[source], 0)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    return source == target or (source, target) == (TimestampType(), SHOP_TIME)


def require_columns(
    actual_columns: Iterable[str], schema: StructType, name: str
) -> None:
    """Raise `SchemaError` if any declared column is missing from ``actual_columns``."""
    present = set(actual_columns)
    missing = [column for column in schema.names if column not in present]
    if missing:
        raise SchemaError(f"{name} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Drop extra columns and widen narrower types; raise `SchemaError` on any other mismatch."""
    require_columns(df.columns, schema, name)
    cast_exprs = []
    for field in schema:
        actual = df.schema[field.name].dataType
        expected = field.dataType.simpleString()
        if not _is_lossless_cast(actual, field.dataType):
            raise SchemaError(
                f"{name}.{field.name} is {actual.simpleString()}, not {expected}"
            )
        cast_exprs.append(f"CAST(`{field.name}` AS {expected}) AS `{field.name}`")
    return df.selectExpr(*cast_exprs)


def require_exact_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate before a write that columns and types match the schema exactly, in any order."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected):
        missing = [" ".join(column) for column in expected if column not in df.dtypes]
        unexpected = [
            " ".join(column) for column in df.dtypes if column not in expected
        ]
        raise SchemaError(
            f"rows do not fit {name}: lacking {missing}, unexpected {unexpected}"
        )
    return df.select(schema.names)
