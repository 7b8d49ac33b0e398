"""Filter a feed to the small fraction of rows whose keys are in a set of any size."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from tillpoints.functions.codes import to_flag, all_not_null
from tillpoints.operators.bloom import BloomFilter, FilterShape
from tillpoints.operators.joins import (
    BROADCAST_LIMIT,
    fits_broadcast,
    lookup,
    rows_and_bytes,
    measure_table,
)
from tillpoints.session import materialize

log = logging.getLogger(__name__)

# Maximum size of one Bloom filter, in bytes per process that holds it.
BLOOM_FILTER_MAX_BYTES_SETTING = "spark.tillpoints.bloomFilter.maxBytes"

# A filter with a higher false positive rate is not worth broadcasting.
MAX_FALSE_POSITIVE_RATE = 0.6


def _build_bloom_filter_if_selective(
    df: DataFrame, keys: Sequence[str], key_count: int
) -> BloomFilter | None:
    max_bytes = df.sparkSession.conf.get(
        BLOOM_FILTER_MAX_BYTES_SETTING, str(BROADCAST_LIMIT)
    )
    shape = FilterShape.fitting(key_count, int(max_bytes))
    if shape.false_positive_rate <= MAX_FALSE_POSITIVE_RATE:
        return BloomFilter(df, keys, shape)
    advice = f"take fewer days at a time, or raise {BLOOM_FILTER_MAX_BYTES_SETTING}"
    log.warning(
        "%d keys overfill a filter of %d bytes; %s", key_count, shape.size, advice
    )
    return None


class KeySet:
    """The keys of a table, materialized once and reused to filter any number of feeds.

    A small enough set is broadcast. A larger one uses a shuffle join, but only on the rows that
    pass its Bloom filter, so the rest of the feed is never shuffled. Both strategies return the
    same rows.

    Attributes:
        table: The materialized input table.
        filter: The Bloom filter, or None if the set is broadcast or far too large for one.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], may_broadcast: bool = True
    ) -> None:
        self.table = materialize(df)
        self.keys = list(keys)
        key_count, is_small = measure_table(self.table.select(self.keys))
        self._is_broadcast = is_small and may_broadcast
        self.filter = None if self._is_broadcast else self._filter_for(key_count)

    def _filter_for(self, key_count: int) -> BloomFilter | None:
        return _build_bloom_filter_if_selective(self.table, self.keys, key_count)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the `matching` rows plus any false positives. The caller must compare the keys."""
        return self.filter.sift(df) if self.filter else self.matching(df)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, preserving duplicates. Null keys never match."""
        keys_df = self.table.select(self.keys)
        if self._is_broadcast:
            return lookup(df, broadcast(keys_df), self.keys, "left_semi").select(
                df.columns
            )
        candidates_df = self.filter.sift(df) if self.filter else df
        # Use an inner join: the optimizer would push a semi-join below the Bloom filter's join.
        return lookup(candidates_df, keys_df.distinct(), self.keys, "inner").select(
            df.columns
        )


class KeySubset:
    """The keys in ``all_keys_df`` that satisfy ``predicate``.

    ``all_keys_df`` must list every key of the rows to be flagged exactly once. This avoids a
    shuffle even when the subset is too large to broadcast: the Bloom filter's few false positives
    can be enumerated, which makes it exact. A shuffle join is needed only if those are also too
    large to broadcast.

    Attributes:
        table: The selected keys, with a broadcast hint if their size allows.
    """

    def __init__(
        self, all_keys_df: DataFrame, keys: Sequence[str], predicate: Column
    ) -> None:
        self.keys, self._filter = list(keys), None
        self.table = all_keys_df.filter(predicate).select(self.keys)
        if fits_broadcast(self.table):
            return
        all_keys_df = materialize(
            all_keys_df.select(*keys, to_flag(predicate).alias("_chosen"))
        )
        self.table, excluded_df = (
            all_keys_df.filter(all_keys_df["_chosen"] == flag).select(self.keys)
            for flag in (1, 0)
        )
        key_count, is_small = measure_table(self.table)
        if is_small:
            self.table = broadcast(self.table)
        elif bloom := _build_bloom_filter_if_selective(self.table, keys, key_count):
            self._mistaken = materialize(bloom.sift(excluded_df))
            _, size_bytes = rows_and_bytes(self._mistaken)
            self._filter = bloom if size_bytes <= BROADCAST_LIMIT else None

    def mark(self, df: DataFrame, flag_name: str) -> DataFrame:
        """Add a 0/1 flag for whether a row's key is in the subset. Null keys get 0."""
        if self._filter:
            false_positives_df = broadcast(
                self._mistaken.withColumn("_mistaken", lit(True))
            )
            joined_df = lookup(
                self._filter.probe(df, "_passes"), false_positives_df, self.keys
            )
            in_subset = col("_passes") & isnull("_mistaken") & all_not_null(self.keys)
        else:
            joined_df = lookup(
                df, self.table.withColumn("_chosen", lit(True)), self.keys
            )
            in_subset = isnotnull("_chosen")
        return joined_df.select(*df.columns, to_flag(in_subset).alias(flag_name))
