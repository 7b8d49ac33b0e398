"""Reprocess the days affected by late-arriving feed rows."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillpoints.functions.money import MILLI_TYPE, total
from tillpoints.operators.joins import join_calendar, stack
from tillpoints.operators.keys import CHAIN_DAY_KEY
from tillpoints.plans.close import run_close
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.scope import Scope
from tillpoints.session import create_literal_df, materialize
from tillpoints.sources.inputs import Inputs
from tillpoints.sources.tables import Warehouse

FEEDS = ("sales_lines", "pos_lines")
_MEASURES = {
    "points_accrued": MILLI_TYPE,
    "points_redeemed": "bigint",
    "discount_net": MILLI_TYPE,
}


def is_late(cutoff: datetime) -> Column:
    """Return a predicate for feed rows loaded at or after ``cutoff`` (store local time)."""
    return col("loaded_at") >= lit(cutoff.isoformat()).cast("timestamp_ntz")


def as_of(inputs: Inputs, cutoff: datetime) -> Inputs:
    """Return the inputs as of ``cutoff`` (store local time). Null load times count as on time."""
    on_time = col("loaded_at").isNull() | ~is_late(cutoff)
    return inputs.replacing(
        **{feed: inputs.raw(feed).filter(on_time) for feed in FEEDS}
    )


def find_late_arrival_days(inputs: Inputs, cutoff: datetime) -> list[int]:
    """Return the calendar days for which either feed has received rows since ``cutoff``."""
    late_df = stack(
        *(inputs.raw(feed).filter(is_late(cutoff)).select("day") for feed in FEEDS)
    )
    return sorted(
        row.day
        for row in join_calendar(late_df, inputs.raw("calendar")).distinct().collect()
    )


def _aggregate_signed_totals(
    entries: DataFrame, count_col: str, sign: int
) -> DataFrame:
    sum_exprs = [(F.sum(name) * sign).alias(name) for name in _MEASURES]
    return entries.groupBy(CHAIN_DAY_KEY).agg(count("*").alias(count_col), *sum_exprs)


def reload_late_days(
    inputs: Inputs,
    warehouse: Warehouse,
    cutoff: datetime,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Rerun the close for every chain, only on days that received rows since ``cutoff``.

    Whole days are reprocessed because one late row can activate a product or change the basis,
    which affects the entries of other tickets. Affected days that were never closed are closed too.

    Returns:
        Per chain and affected day, the ledger row counts before and after, and the change in points
        and net discount.
    """
    scope = Scope.of(
        product(programme.scope().chain_codes, find_late_arrival_days(inputs, cutoff))
    )
    before_df = materialize(
        _aggregate_signed_totals(warehouse.ledger.read_days(scope), "rows_before", -1)
    )
    if scope.chain_days:
        run_close(ClosePlan(inputs, scope, programme), warehouse)
    after_df = _aggregate_signed_totals(
        warehouse.ledger.read_days(scope), "rows_after", 1
    )
    chain_days_df = create_literal_df(
        inputs.spark, scope.chain_days, "chain_code string, day int"
    )
    return (
        stack(chain_days_df, before_df, after_df)
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            *(total(name).alias(name) for name in ("rows_before", "rows_after")),
            *(
                total(name, dtype).alias(f"{name}_change")
                for name, dtype in _MEASURES.items()
            ),
        )
    )
