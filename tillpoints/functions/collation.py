"""Case-insensitive code comparison, for programmes migrated from a case-insensitive database.

In Spark, collation is part of a column's type. Once set on the inputs, it applies to every filter,
prefix match, grouping and join on them, and the result retains one of the equivalent case variants.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collate, lit, lower, replace, when

from tillpoints.programme import Programme

CASE_INSENSITIVE_COLLATION = "UTF8_LCASE"
CASE_INSENSITIVE_STRING = f"string collate {CASE_INSENSITIVE_COLLATION}"


def collate_column(column: Column, programme: Programme) -> Column:
    """Apply the case-insensitive collation to a column if the programme ignores case."""
    return (
        collate(column, CASE_INSENSITIVE_COLLATION) if programme.ignore_case else column
    )


def apply_collation(df: DataFrame, programme: Programme) -> DataFrame:
    """Apply the programme's collation to every string column, as in `collate_column`.

    ``chain_code`` appears in partition paths, so it is normalized to the programme's casing instead.
    """
    if not programme.ignore_case:
        return df
    string_cols = {
        name: collate(name, CASE_INSENSITIVE_COLLATION)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    if "chain_code" in string_cols:
        codes = [chain.code for chain in programme.chains]
        canonical_codes = (
            when(string_cols["chain_code"] == code, code) for code in codes
        )
        string_cols["chain_code"] = coalesce(*canonical_codes, "chain_code")
    return df.withColumns(string_cols)


def remove_collation(df: DataFrame) -> DataFrame:
    """Cast case-insensitive columns back to the plain strings that tables store."""
    collated_cols = [
        name for name, dtype in df.dtypes if dtype == CASE_INSENSITIVE_STRING
    ]
    return (
        df.withColumns({name: col(name).cast("string") for name in collated_cols})
        if collated_cols
        else df
    )


def fold_case(column: Column) -> Column:
    """Case-fold a column to a plain string that is identical for all case variants."""
    # The collation treats the two lowercase sigmas as equal, but lower() keeps them distinct.
    return replace(lower(column.cast("string")), lit("ς"), lit("σ"))


def normalize_case(df: DataFrame) -> DataFrame:
    """Apply `fold_case` to case-insensitive columns, for byte-based operations such as sketches."""
    collated_cols = [
        name for name, dtype in df.dtypes if dtype == CASE_INSENSITIVE_STRING
    ]
    return (
        df.withColumns({name: fold_case(col(name)) for name in collated_cols})
        if collated_cols
        else df
    )


def pushdown_code_filter(
    column: str, codes: Iterable[str], programme: Programme
) -> Column:
    """Build a Parquet pushdown predicate for rows whose raw, padded column may match a code.

    The prefix match is binary, so only a code's leading digits are checked when case is ignored.
    """
    if programme.ignore_case:
        codes = ["".join(takewhile(str.isdigit, code)) for code in codes]
    return reduce(or_, map(col(column).startswith, codes), lit(False))
