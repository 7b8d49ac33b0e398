"""Repair jobs for duplicate ledger loads and for drift between the fact table and the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_set,
    count,
    greatest,
    lit,
    sequence,
    when,
)

from tillpoints.functions.money import MILLI_TYPE, coalesce_zero, total, integer_divide
from tillpoints.operators.copies import count_copies, expand_copies
from tillpoints.operators.joins import join_calendar, stack
from tillpoints.operators.keys import CHAIN_DAY_KEY
from tillpoints.operators.ledger import fact_rows
from tillpoints.operators.partitions import by_store_ticket, limit_scan_partition_size
from tillpoints.plans.close import load_fact
from tillpoints.session import materialize
from tillpoints.sources.inputs import Inputs
from tillpoints.sources.tables import DailyTable, Warehouse

_FACT_DAY_KEY = ["chain_code", "day_key"]

# Euclid's algorithm needs at most this many iterations for 64-bit integers.
_MAX_GCD_ITERATIONS = 92


def _gcd(first: Column, second: Column) -> Column:
    def euclid_step(acc: Column, _: Column) -> Column:
        return when(acc[1] == 0, acc).otherwise(array(acc[1], acc[0] % acc[1]))

    return aggregate(
        sequence(lit(1), lit(_MAX_GCD_ITERATIONS)), array(first, second), euclid_step
    )[0]


def infer_load_counts(entries: DataFrame) -> DataFrame:
    """Infer how many times each chain-day was loaded, with its current row and points totals.

    A single load can contain legitimate duplicates, so ``load_count`` is the greatest common divisor
    of the per-row duplicate counts. n rows have fewer than sqrt(2n) distinct counts.
    """
    initial_gcd = lit(0).cast("bigint")
    return (
        count_copies(by_store_ticket(entries))
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            aggregate(collect_set("copies"), initial_gcd, _gcd).alias("load_count"),
            F.sum("copies").alias("rows_before"),
            F.sum(col("points_accrued") * col("copies")).alias("points_before"),
        )
    )


def repair_double_loads(ledger: DailyTable) -> DataFrame:
    """Remove duplicate loads, rewriting only the chain-days that were loaded more than once.

    An interrupted repair can be resumed by rerunning it.

    Returns:
        The load count, row counts before and after, and points removed, per chain and day.
    """
    ledger.finish_rewrite()
    with limit_scan_partition_size(ledger.spark):
        stats_before = materialize(infer_load_counts(ledger.read()))
    duplicated_days = stats_before.filter(col("load_count") > 1).select(
        *CHAIN_DAY_KEY, "load_count"
    )
    scope = ledger.days_of(duplicated_days)
    if scope.chain_days:
        single_load_df = (
            count_copies(by_store_ticket(ledger.read_days(scope)))
            .join(broadcast(duplicated_days), CHAIN_DAY_KEY)
            .withColumn("copies", integer_divide(col("copies"), col("load_count")))
            .drop("load_count")
        )
        with limit_scan_partition_size(ledger.spark):
            ledger.rewrite_days(expand_copies(materialize(single_load_df)))
    stats_after = (
        ledger.read()
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            count("*").alias("rows_after"),
            F.sum("points_accrued").alias("points_after"),
        )
    )
    points_removed = (col("points_before") - col("points_after")).cast(MILLI_TYPE)
    return stats_before.join(stats_after, CHAIN_DAY_KEY).select(
        *CHAIN_DAY_KEY,
        "load_count",
        "rows_before",
        "rows_after",
        points_removed.alias("points_removed"),
    )


def compute_fact_drift(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Count the expected, actual, missing and surplus fact rows per chain and day.

    Rows are compared on all columns, and duplicates are counted.
    """
    dfs_by_count_col = {"expected_rows": expected_df, "rows_before": actual_df}
    count_diff = col("expected_rows") - col("rows_before")
    return (
        stack(*(df.withColumn(name, lit(1)) for name, df in dfs_by_count_col.items()))
        .groupBy(expected_df.columns)
        .agg(*(count(name).alias(name) for name in dfs_by_count_col))
        .groupBy(_FACT_DAY_KEY)
        .agg(
            *(total(name).alias(name) for name in dfs_by_count_col),
            total(greatest(count_diff, lit(0))).alias("missing_rows"),
            total(greatest(-count_diff, lit(0))).alias("surplus_rows"),
        )
    )


def repair_fact(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Reload only the calendar days on which the fact table has drifted from the ledger.

    Returns:
        The pre-repair `compute_fact_drift` result, with each day's new row count in ``rows_after``.
    """
    warehouse.ledger.finish_rewrite()
    calendar = inputs.raw("calendar")
    fact = warehouse.fact
    entries = join_calendar(warehouse.ledger.read(), calendar)
    expected_df = fact_rows(
        entries, inputs.clean("dim_store"), inputs.clean("dim_product")
    )
    drift = materialize(compute_fact_drift(expected_df, fact.read()))
    drifted_days = drift.filter((col("missing_rows") > 0) | (col("surplus_rows") > 0))
    scope = fact.days_of(join_calendar(drifted_days, calendar, "day_key"))
    if scope.chain_days:
        load_fact(inputs, warehouse, scope)
    stats_after = fact.read().groupBy(_FACT_DAY_KEY).agg(count("*").alias("rows_after"))
    return drift.join(stats_after, _FACT_DAY_KEY, "left").withColumn(
        "rows_after", coalesce_zero("rows_after")
    )
