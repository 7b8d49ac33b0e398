"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned by the sort order. Each partition is computed independently and then
offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from tillpoints.functions.money import coalesce_zero
from tillpoints.operators.joins import lookup
from tillpoints.session import create_literal_df, materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each entry in ``measures``.

    ``order_by`` must be unique per row; aggregate ties first.
    """
    # Range boundaries are sampled, so materialize them before two plans depend on them.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(
            coalesce_zero(F.sum(measure)).alias(f"_before_{name}")
            for name, measure in measures.items()
        )
    )
    # One row per shuffle partition, which bounds what is collected and broadcast here.
    partition_sums = sorted(sums_df.collect())
    partition_ids, *columns = (
        [row[name] for row in partition_sums] for name in sums_df.columns
    )
    offsets = zip(partition_ids, *(accumulate(column, initial=0) for column in columns))
    offsets_df = create_literal_df(
        df.sparkSession, offsets, sums_df.schema.simpleString()
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        *(
            (col(f"_before_{name}") + coalesce_zero(F.sum(measure).over(window))).alias(
                name
            )
            for name, measure in measures.items()
        ),
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a consecutive row number starting at 1, in one shuffle.

    Rows that tie on ``order_by`` get adjacent numbers in arbitrary order.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The generated IDs are consecutive within a partition, with large gaps between partitions.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    start_positions = accumulate((row_count for _, _, row_count in stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(stats, start_positions)
    ]
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, position
    )


def with_count_below(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add, for each entry in ``measures``, the number of rows with a strictly smaller value.

    Only distinct values are ranked, so a heavily repeated value costs no more than any other.
    Measures must not be null, and ``df``, which is read twice, should be materialized.
    """
    histogram = (
        df.select(posexplode(array(*measures.values())).alias("_measure", "_value"))
        .groupBy("_measure", "_value")
        .count()
    )
    # Rank all measures in one pass, each with a running total over only its own values.
    measure_counts = {
        name: when(col("_measure") == index, col("count"))
        for index, name in enumerate(measures)
    }
    ranked_df = with_running_totals(histogram, ["_measure", "_value"], measure_counts)
    value_type = histogram.schema["_value"].dataType
    result_df = df
    for name, measure in measures.items():
        counts_df = ranked_df.select(
            "_value", (col(name) - measure_counts[name]).alias(name)
        ).dropna()
        result_df = lookup(
            result_df.withColumn("_value", measure.cast(value_type)),
            counts_df,
            ["_value"],
        )
    return result_df.select(*df.columns, *measures)
