"""Build the points ledger and the warehouse fact table derived from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, rtrim

from tillpoints.operators.joins import lookup_dimension, lookup_stores
from tillpoints.sources import schemas

# A function that left-joins a DataFrame to a dimension on one column, such as `lookup_dimension`.
DimensionLookup = Callable[[DataFrame, DataFrame, str], DataFrame]


def _to_ledger_schema(df: DataFrame) -> DataFrame:
    missing_fields = [field for field in schemas.LEDGER if field.name not in df.columns]
    zero_cols = {field.name: lit(0).cast(field.dataType) for field in missing_fields}
    return df.withColumns(zero_cols).select(schemas.LEDGER.names)


def ledger_entries(accrual_df: DataFrame, redemption_df: DataFrame) -> DataFrame:
    """Union accrual and redemption entries, filling each type's missing measures with 0.

    A redeemed line's net sales appear under both entry types, so sales totals must filter to one.
    """
    return _to_ledger_schema(redemption_df).unionByName(_to_ledger_schema(accrual_df))


def _build_surrogate_key_lookup(
    dimension: DataFrame, code_col: str, key_col: str
) -> DataFrame:
    return dimension.groupBy(rtrim(code_col).alias(code_col)).agg(
        F.max(key_col).alias(key_col)
    )


def with_surrogate_keys(
    df: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    lookup_fn: DimensionLookup = lookup_dimension,
) -> DataFrame:
    """Add ``store_key`` and ``product_key`` without dropping or duplicating rows.

    An unknown code gives a null key, and a code with several keys takes the largest. Codes are
    compared under the dimensions' collation, and ``lookup_fn`` joins the product dimension.
    """
    stores = _build_surrogate_key_lookup(dim_store, "store_code", "store_key")
    products = _build_surrogate_key_lookup(dim_product, "product_code", "product_key")
    code_types = dict([stores.dtypes[0], products.dtypes[0]])
    df = df.withColumns(
        {name: rtrim(name).cast(dtype) for name, dtype in code_types.items()}
    )
    return lookup_stores(lookup_fn(df, products, "product_code"), stores, "store_code")


def fact_rows(
    entries: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    lookup_fn: DimensionLookup = lookup_dimension,
) -> DataFrame:
    """Build one fact row per ledger entry, with surrogate keys for codes and no ticket or customer."""
    return (
        with_surrogate_keys(entries, dim_store, dim_product, lookup_fn)
        .withColumnsRenamed({"day": "day_key", "month": "month_key"})
        .select(schemas.FACT.names)
    )


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Add a not-null check on ``column`` that fails the job at runtime instead of writing a null."""
    return df.withColumn(
        column, coalesce(column, raise_error(f"{column} must not be null"))
    )
