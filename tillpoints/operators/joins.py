"""Skew-resistant joins, for when one key holds a large share of the rows.

Choose by how the lookup side grows: `join_calendar` and `lookup_stores` for bounded tables,
`lookup_dimension` or `lookup_stored` for slowly growing master data, and `lookup` for tables
derived from the feeds themselves. To filter a feed to a small subset, use `key_sets.KeySet`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillpoints.functions.collation import CASE_INSENSITIVE_STRING, fold_case
from tillpoints.functions.money import coalesce_zero, total
from tillpoints.session import Materializer, materialize

DIMENSION_SALTS = 16

# Maximum size that `materialize_lookup` broadcasts, in bytes of the executor-side hash table.
BROADCAST_LIMIT = 64 * 1024 * 1024
_HASH_ENTRY_BYTES = 64

# Maximum bytes of a large dimension that `lookup_stored` broadcasts. Defaults to `BROADCAST_LIMIT`.
COMMON_BYTES_SETTING = "spark.tillpoints.commonCodes.maxBytes"
_RANKS_PER_DOUBLING = 8

# `lookup_stores` always broadcasts a store list up to this size, in bytes as estimated by Spark.
STORE_LIST_LIMIT = 1024 * 1024


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation replaces several outer joins with one shuffle, and partial
    aggregation reduces a hot key to one row per task before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for a plain scan is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def _entry_bytes(df: DataFrame) -> Column:
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(("string", "binary"))
    ]
    byte_lengths = (coalesce_zero(octet_length(name)) for name in var_length_cols)
    return sum(byte_lengths, lit(_HASH_ENTRY_BYTES + 8 * len(df.columns)))


def rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the bytes the rows would occupy in a hash table."""
    return df.agg(count("*"), total(_entry_bytes(df))).first()


def measure_table(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the measured size allows a broadcast."""
    row_count, size_bytes = rows_and_bytes(df)
    return row_count, size_bytes <= BROADCAST_LIMIT and _broadcast_threshold(df) >= 0


def materialize_lookup(
    lookup_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint only if its measured size allows.

    Spark assumes a table derived from a large feed is also large and would shuffle the feed to join
    it, even if it holds only a day's few exceptions. A large table still gets a shuffle join.
    """
    lookup_df = materializer(lookup_df)
    _, is_small = measure_table(lookup_df)
    return broadcast(lookup_df) if is_small else lookup_df


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Apply `materialize_lookup` unless Spark's size estimate already allows a broadcast."""
    return lookup_df if fits_broadcast(lookup_df) else materialize_lookup(lookup_df)


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, identical for keys that compare equal."""
    # Spark hashes a string's bytes regardless of its collation.
    case_insensitive_cols = {
        name for name, dtype in rows.dtypes if dtype == CASE_INSENSITIVE_STRING
    }
    return xxhash64(
        *(fold_case(col(key)) if key in case_insensitive_cols else key for key in keys)
    )


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that is not itself skewed. Null keys never match.

    Spark broadcasts the table if its size allows, and otherwise shuffles both sides and splits
    skewed partitions. It skips the split when the join shares its partitioning with an adjacent
    aggregation, as nearly every join here would. Adding the key hash to the join keys gives the
    join its own shuffles and a cheap leading sort column.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    for key in keys:
        # Equal values of different types hash differently, and would silently fail to match.
        if row_types[key] != lookup_types[key]:
            raise TypeError(
                f"cannot look up {key}: {row_types[key]} against {lookup_types[key]}"
            )
    hash_col = key_hash(rows, keys)
    left_df, right_df = (df.withColumn("_hash", hash_col) for df in (rows, lookup_df))
    return left_df.join(right_df, ["_hash", *keys], how).drop("_hash")


def lookup_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a much smaller master or dimension table on a heavily skewed key.

    A small enough dimension is broadcast; a larger one is replicated once per salt. A row's salt
    comes from its input partition ID, which spreads even identical rows and is stable on retry.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), key, how)
    salted_df = rows.withColumn("_salt", spark_partition_id() % DIMENSION_SALTS)
    salts = explode(sequence(lit(0), lit(DIMENSION_SALTS - 1)))
    return salted_df.join(
        dimension.withColumn("_salt", salts), [key, "_salt"], how
    ).drop("_salt")


def _highest_rare_rank(ranked_df: DataFrame) -> int | None:
    """Return the highest ``_rank`` too large to broadcast with all higher ranks, or None if all fit."""
    remaining_bytes = int(
        ranked_df.sparkSession.conf.get(COMMON_BYTES_SETTING, str(BROADCAST_LIMIT))
    )
    sizes_df = ranked_df.groupBy("_rank").agg(
        total(_entry_bytes(ranked_df.drop("_rank")))
    )
    for rank, size_bytes in sorted(sizes_df.collect(), reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            return rank
    return None


def lookup_stored(
    rows: DataFrame, dimension: DataFrame, key: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Left-join stored rows to a dimension, avoiding a shuffle for most of them.

    If the dimension is too large, only the most frequent keys in ``rows`` are broadcast, matched
    or not. The remaining rows, which have no hot keys, are shuffled and then rebalanced by the
    ``folders`` columns for a partitioned write. The rows are read up to three times.
    """
    if fits_broadcast(dimension):
        return lookup_dimension(rows, dimension, key)
    rank = floor(_RANKS_PER_DOUBLING * log2(count("*"))).alias("_rank")
    ranked_df = materialize(
        rows.dropna(subset=key).groupBy(key).agg(rank).join(dimension, key, "left")
    )
    cutoff_rank = _highest_rare_rank(ranked_df)
    if cutoff_rank is None:
        return rows.join(broadcast(ranked_df.drop("_rank")), key, "left")

    is_rare = col("_rank") <= cutoff_rank
    joined_df = rows.join(broadcast(ranked_df.filter(~is_rare)), key, "left")
    is_resolved = isnotnull("_rank") | isnull(key)
    remaining_df = joined_df.filter(~is_resolved).select(rows.columns)
    remaining_df = remaining_df.join(
        ranked_df.filter(is_rare).drop("_rank"), key, "left"
    )
    rebalanced_df = (
        remaining_df.hint("rebalance", *folders) if folders else remaining_df
    )
    return stack(joined_df.filter(is_resolved).drop("_rank"), rebalanced_df)


def can_broadcast_stores(stores: DataFrame) -> bool:
    """Return whether `lookup_stores` would broadcast this store list."""
    return estimated_bytes(stores) <= STORE_LIST_LIMIT or fits_broadcast(stores)


def lookup_stores(
    rows: DataFrame, stores: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a store list like `lookup_dimension`, but broadcast a small one regardless of config."""
    if can_broadcast_stores(stores):
        return rows.join(broadcast(stores), key, how)
    return lookup_dimension(rows, stores, key, how)


def add_match_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a 0/1 flag for whether a row's key exists in ``lookup_df``, which may have duplicates."""
    flags_df = prepare_lookup(lookup_df.select(*keys).distinct()).withColumn(
        name, lit(1)
    )
    return lookup(rows, flags_df, keys).select(
        *rows.columns, coalesce_zero(name).alias(name)
    )


def add_dimension_match_flag(
    rows: DataFrame, master: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a flag like `add_match_flag`, joining a master or dimension with `lookup_dimension`."""
    flags_df = master.select(key).distinct().withColumn(name, lit(1))
    return lookup_dimension(rows, flags_df, key).select(
        *rows.columns, coalesce_zero(name).alias(name)
    )


def join_calendar(
    rows: DataFrame,
    calendar: DataFrame,
    day_column: str = "day",
    how: str = "left_semi",
) -> DataFrame:
    """Filter to rows on calendar days. A calendar has at most 366 rows a year, so it is broadcast.

    With ``how="left"`` all rows are kept, and ``calendar_day`` is null on unmatched days.
    """
    days_df = broadcast(calendar.select(col("day").cast("int").alias("calendar_day")))
    return rows.join(days_df, col(day_column) == col("calendar_day"), how)
