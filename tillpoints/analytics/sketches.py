"""Approximate aggregations using bounded-size sketches, built per partition and then merged."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tillpoints.functions import rules
from tillpoints.functions.codes import is_non_empty
from tillpoints.functions.days import to_epoch_day, day_to_month
from tillpoints.operators.joins import lookup, materialize_lookup
from tillpoints.operators.ranking import with_row_number
from tillpoints.programme import Programme
from tillpoints.session import get_shuffle_partitions
from tillpoints.sources.schemas import INT, TEXT, schema_of

# Distinct-count sketches have size 2**14, for a standard error of 0.8%.
SKETCH_BITS = 14

MEMBER_SKETCHES_SCHEMA = schema_of(chain_code=TEXT, day=INT, members=BinaryType())


def daily_member_sketches(ledger: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 KB) of the members per chain and day."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("members")
    return (
        ledger.filter(col("customer_id").isNotNull())
        .groupBy("chain_code", "day")
        .agg(sketch)
    )


def member_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 28-day active members from `daily_member_sketches` alone."""
    sliding_window = (
        Window.partitionBy("chain_code")
        .orderBy(to_epoch_day("day"))
        .rangeBetween(-27, 0)
    )
    return sketches.select(
        "chain_code",
        "day",
        hll_sketch_estimate("members").alias("members_day"),
        hll_sketch_estimate(hll_union_agg("members").over(sliding_window)).alias(
            "members_28d"
        ),
    )


def ticket_quantiles(
    sales: DataFrame, programme: Programme, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of members' ticket totals per store and month (rank error 1/accuracy)."""
    store_month_key = ["store_code", "month"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("amount", list(quantiles.values()), accuracy)
    return (
        sales.filter(rules.is_member(programme))
        .dropna(subset=["store_code", "ticket_id", "ticket_total"])
        .withColumn("month", day_to_month("day"))
        .groupBy(*store_month_key, "ticket_id")
        .agg(F.max("ticket_total").alias("amount"))
        .groupBy(store_month_key)
        .agg(
            count("*").alias("ticket_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def heavy_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of a chain's sales lines, with estimated counts.

    The frequent-items sketch has an error of at most 3.5 * line count / items tracked, here 7% of
    ``min_share``. A threshold of 90% of ``min_share`` therefore gives no false negatives, and no
    false positives below 80% of ``min_share``.
    """
    k = ceil(2 / min_share)
    max_tracked = ceil(50 / min_share)
    top_k = call_function("approx_top_k", col("product_code"), lit(k), lit(max_tracked))
    return (
        sales.filter(is_non_empty("product_code"))
        .groupBy("chain_code")
        .agg(top_k.alias("leaders"), count("*").alias("chain_lines"))
        .select("chain_code", inline("leaders"), "chain_lines")
        .withColumnsRenamed({"item": "product_code", "count": "estimated_lines"})
        .filter(col("estimated_lines") >= col("chain_lines") * (0.9 * min_share))
    )


def store_overlap(ledger: DataFrame) -> DataFrame:
    """Estimate the member union and intersection sizes for each pair of stores.

    The ledger is aggregated to one theta sketch per store. Each output row then compares two
    sketches, so the remaining cost does not grow with the number of members or entries.
    """
    sketch = theta_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("members")
    visits = ledger.dropna(subset=["store_code", "customer_id"])
    stores = materialize_lookup(
        with_row_number(visits.groupBy("store_code").agg(sketch), ["store_code"])
    )
    # Repartition the index pairs before joining the sketches, to keep sketches out of the shuffle.
    pairs = (
        stores.select(col("position").alias("position_b"))
        .filter(col("position_b") > 1)
        .withColumn("position_a", explode(sequence(lit(1), col("position_b") - 1)))
        .repartition(
            get_shuffle_partitions(ledger.sparkSession), "position_a", "position_b"
        )
    )
    for side in "ab":
        sketches = stores.toDF(f"store_{side}", f"members_{side}", f"position_{side}")
        pairs = lookup(pairs, sketches, [f"position_{side}"])
    union_size = theta_sketch_estimate(
        theta_union("members_a", "members_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("members_a", "members_b")
    )
    return pairs.select(
        "store_a",
        "store_b",
        union_size.alias("either_members"),
        least(intersection_size, union_size).alias("shared_members"),
    )
