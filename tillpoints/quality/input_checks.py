"""Per-input checks: invalid codes, inconsistent tickets, unmapped till stores and late rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    when,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag
from tillpoints.functions.days import arrival_lag_days
from tillpoints.functions.money import MONEY_TYPE, coalesce_zero, total
from tillpoints.operators.joins import (
    add_dimension_match_flag,
    lookup_stores,
    join_calendar,
    stack,
)
from tillpoints.operators.keys import CHAIN_DAY_KEY, TICKET_KEY
from tillpoints.operators.till import filter_redeeming_stores
from tillpoints.programme import Programme

# The join key columns that jobs use for lookups, per table.
LOOKUP_CODES = {
    "products": ["product_code"],
    "dim_product": ["product_code"],
    "stores": ["store_code", "legacy_store_code"],
    "dim_store": ["store_code"],
}


def find_invalid_lookup_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate or null lookup codes, which would fan out or drop rows in a join."""
    codes = stack(
        *(
            table.unpivot([], LOOKUP_CODES[name], "column_name", "code").withColumn(
                "table_name", lit(name)
            )
            for name, table in tables.items()
        )
    )
    problem = when(col("code").isNull(), "missing").when(F.count("*") > 1, "repeated")
    return (
        codes.groupBy("table_name", "column_name", "code")
        .agg(problem.alias("problem"), F.count("*").alias("row_count"))
        .filter(col("problem").isNotNull())
    )


def find_inconsistent_tickets(sales: DataFrame) -> DataFrame:
    """Find tickets whose lines do not sum to a single total, which breaks points proration."""
    problem = (
        when(col("min_total").isNull(), "no_total")
        .when(col("min_total") != col("max_total"), "several_totals")
        .when(col("gross") != col("min_total"), "sum_differs")
    )
    return (
        sales.filter(col("ticket_id").isNotNull())
        .groupBy(TICKET_KEY)
        .agg(
            F.count("*").alias("line_count"),
            total("gross", MONEY_TYPE).alias("gross"),
            F.min("ticket_total").alias("min_total"),
            F.max("ticket_total").alias("max_total"),
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


def product_coverage(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count sales lines with a known, empty or null product code, per chain and calendar day."""
    lines = join_calendar(sales, calendar).select(
        *CHAIN_DAY_KEY, "product_code", "gross"
    )
    return (
        add_dimension_match_flag(lines, products, "product_code", "is_listed")
        .groupBy(CHAIN_DAY_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("is_listed").alias("listed_lines"),
            count_if(col("product_code") == "").alias("empty_product_lines"),
            count_if(col("product_code").isNull()).alias("null_product_lines"),
            F.sum("gross").cast(MONEY_TYPE).alias("gross"),
        )
    )


def store_mapping_coverage(
    pos_lines: DataFrame, stores: DataFrame, programme: Programme
) -> DataFrame:
    """Report the mapping status, row count and points spent for each till store code.

    A close fans out rows with a ``shared`` code and drops rows with an ``excluded`` or
    ``unknown`` code.
    """
    store_counts = (
        stack(
            stores.select("legacy_store_code"),
            filter_redeeming_stores(stores, programme),
        )
        .groupBy(col("legacy_store_code").alias("mapped_code"))
        .agg(count_distinct("store_code").alias("store_count"))
    )
    pos_totals = (
        pos_lines.groupBy("legacy_store_code")
        .agg(
            F.count("*").alias("line_count"),
            total("points_spent").alias("points_spent"),
        )
        .withColumn("mapped_code", rules.remap_store_code(programme))
    )
    count = col("store_count")
    status = (
        when(count == 0, "excluded")
        .when(count == 1, "mapped")
        .when(count > 1, "shared")
    )
    return lookup_stores(pos_totals, store_counts, "mapped_code").select(
        "legacy_store_code",
        "mapped_code",
        coalesce_zero(count).alias("store_count"),
        status.otherwise("unknown").alias("status"),
        "line_count",
        "points_spent",
    )


def arrival_lag_report(
    feeds: Mapping[str, DataFrame], calendar: DataFrame
) -> DataFrame:
    """Report the lag in days between business day and load date, per feed and calendar day.

    The 99th percentile is exact. It is computed from a histogram with one row per load date.
    """
    load_date = col("loaded_at").cast("date").alias("loaded_at")
    arrivals = stack(
        *(
            feed.select(lit(name).alias("feed"), "day", load_date)
            for name, feed in feeds.items()
        )
    )
    histogram = join_calendar(arrivals.groupBy(arrivals.columns).count(), calendar)
    lag, count = col("lag"), col("count")
    lag_count = F.sum(when(lag.isNotNull(), count))
    day_window = Window.partitionBy("feed", "day")
    reaches_p99 = (
        lag_count.over(day_window.orderBy("lag")) * 100
        >= lag_count.over(day_window) * 99
    )
    return (
        histogram.withColumn("lag", arrival_lag_days())
        .withColumn("reaches_p99", reaches_p99)
        .groupBy("feed", "day")
        .agg(
            total(count).alias("line_count"),
            total(when(lag.isNull(), count)).alias("untimed_lines"),
            total(when(lag > 1, count)).alias("late_lines"),
            F.min(when(col("reaches_p99"), lag)).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def store_chains(
    stores: DataFrame, sales: DataFrame, dim_store: DataFrame, programme: Programme
) -> DataFrame:
    """Report sales and dimension rows booked to a different chain, per store and chain name.

    Chain names missing from the programme default to its last chain and are flagged
    ``is_catch_all``, to show the effect of a lenient mapping. A close rejects such names.
    """
    fallback_chain = programme.chains[-1]
    chain_code = rules.chain_code_by_name(programme)
    key_cases = (
        when(col("chain_name") == chain.name, chain.key) for chain in programme.chains
    )
    chain_columns = {
        "chain_code": coalesce(chain_code, lit(fallback_chain.code)),
        "chain_key": coalesce(*key_cases, lit(fallback_chain.key)),
        "is_catch_all": to_flag(chain_code.isNull()),
    }
    store_chain_pairs = (
        stores.select("store_code", "chain_name").dropna(subset="store_code").distinct()
    )
    sales_totals = sales.groupBy(
        "store_code", col("chain_code").alias("booked_code")
    ).agg(F.count("*").alias("lines"), F.sum("gross").alias("gross"))
    key_counts = dim_store.groupBy(
        "store_code", col("chain_key").alias("booked_key")
    ).agg(F.count("*").alias("keys"))
    code_mismatch = ~col("booked_code").eqNullSafe(col("chain_code"))
    key_mismatch = ~col("booked_key").eqNullSafe(col("chain_key"))
    return (
        store_chain_pairs.withColumns(chain_columns)
        .join(stack(sales_totals, key_counts), "store_code", "left")
        .groupBy(*store_chain_pairs.columns, *chain_columns)
        .agg(
            total("lines").alias("line_count"),
            total(when(code_mismatch, col("lines"))).alias("other_chain_lines"),
            total(when(code_mismatch, col("gross")), MONEY_TYPE).alias(
                "other_chain_gross"
            ),
            total(when(key_mismatch, col("keys"))).alias("other_chain_keys"),
        )
    )


def intake_totals(pos_records: DataFrame, sales_records: DataFrame) -> DataFrame:
    """Compute control totals for both feeds' `Intake.records`, to reconcile with source systems.

    Returns one row per feed, status and day. Quarantined records have no day and are only counted.
    """
    records = stack(
        pos_records.withColumns(
            {"feed": lit("pos"), "ticket_id": col("raw_ticket_id")}
        ),
        sales_records.withColumn("feed", lit("sales")),
    )
    return records.groupBy("feed", "status", "day").agg(
        F.count("*").alias("record_count"),
        count_if(isnull("reason") & isnull("product_code")).alias("null_products"),
        total("gross", MONEY_TYPE).alias("gross"),
        total(length("ticket_id")).alias("id_chars"),
    )
