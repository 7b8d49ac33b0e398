"""Add missing products to the product dimension to prevent null keys in the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillpoints.functions.codes import to_flag, is_non_empty, rtrim_strings
from tillpoints.operators.joins import stack
from tillpoints.operators.ranking import with_row_number
from tillpoints.sources.tables import Table


def add_missing_products(dimension: Table, *source_dfs: DataFrame) -> DataFrame:
    """Insert each ``product_code`` in ``source_dfs`` that is missing from the dimension.

    Surrogate keys are assigned consecutively after the current maximum, in product code order.
    Existing rows are not rewritten, and a rerun inserts nothing.

    Returns:
        The updated dimension, with ``is_new`` set to 1 on the rows inserted by this run.
    """
    existing_df = dimension.read()
    max_key = existing_df.agg(F.max("product_key")).first()[0] or 0
    new_codes = (
        rtrim_strings(
            stack(existing_df, *(df.select("product_code") for df in source_dfs))
        )
        .filter(is_non_empty("product_code"))
        .groupBy("product_code")
        .agg(count("product_key").alias("keys"))
        .filter(col("keys") == 0)
    )
    new_key = (col("position") + max_key).alias("product_key")
    dimension.append(
        with_row_number(new_codes, ["product_code"]).select(new_key, "product_code")
    )

    updated_df = dimension.read()
    if not updated_df.groupBy("product_key").count().filter(col("count") > 1).isEmpty():
        raise RuntimeError(f"product_key is not unique in {dimension.path}")
    return updated_df.withColumn("is_new", to_flag(col("product_key") > max_key))
