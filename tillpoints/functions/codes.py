"""Text codes and the 0/1 flags derived from them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    rtrim,
    substring,
    when,
)


def rtrim_strings(rows: DataFrame) -> DataFrame:
    """Strip the trailing spaces that fixed-width systems add to every text column."""
    return rows.withColumns(
        {name: rtrim(name) for name, kind in rows.dtypes if kind == "string"}
    )


def is_non_empty(column: str) -> Column:
    """True for text that is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def all_not_null(columns: Iterable[str]) -> Column:
    """True where none of the columns is null."""
    return reduce(and_, map(isnotnull, columns))


def to_flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it is false or unknown."""
    return when(condition, 1).otherwise(0)


def is_flag_set(flag_column: str) -> Column:
    """True where a 0/1 column is 1."""
    return col(flag_column) == 1


def till_ticket_id() -> Column:
    """The sales feed's ``store-yyyyMMdd-register-number-HHmm``; null if any part is."""
    parts = ["store_code", "day", "register", "ticket_number"]
    clock = concat(substring("time", 1, 2), substring("time", 4, 2))
    # With the test spelled out, a filter on null ids does not have to build each id first.
    is_whole = all_not_null([*parts, "time"])
    return when(is_whole, concat_ws("-", *parts, clock))


def line_key_text() -> Column:
    """Ticket and product as one text, for display. It can collide, so nothing joins on it."""
    return concat("ticket_id", "product_code")
