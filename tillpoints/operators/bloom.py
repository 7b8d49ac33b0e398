"""A size-bounded Bloom filter, built and probed using only Spark SQL functions.

All bits of a key lie in one 64-bit word (the register-blocked filter of Lang et al.,
"Performance-Optimal Filtering", 2019). The build is a ``bit_or`` per word, partially aggregated
before the shuffle, and a probe needs one memory access. Words are stored in pages, one array per
row, so the broadcast table is barely larger than the bit array itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillpoints.operators.joins import BROADCAST_LIMIT, key_hash, stack
from tillpoints.session import materialize

BITS_PER_KEY = 16
_WORD_BITS = 64
_PAGE_SHIFT = 10
_MAX_BITS_SET = 8


@dataclass(frozen=True)
class FilterShape:
    """Bloom filter sizing: ``words`` words (a power of two), with ``bits_set`` bits set per key."""

    key_count: int
    words: int
    bits_set: int

    @classmethod
    def fitting(cls, key_count: int, max_bytes: int = BROADCAST_LIMIT) -> FilterShape:
        """Size for at least `BITS_PER_KEY`, capped at ``max_bytes``, with optimal ``bits_set``."""
        if max_bytes < _WORD_BITS // 8:
            raise ValueError("a Bloom filter needs at least one word")
        target_words = (
            1 << (max(key_count * BITS_PER_KEY - 1, 0) // _WORD_BITS).bit_length()
        )
        max_words = 1 << (8 * max_bytes // _WORD_BITS).bit_length() - 1
        bit_counts = range(1, _MAX_BITS_SET + 1)
        shapes = (
            cls(key_count, min(target_words, max_words), bits_set)
            for bits_set in bit_counts
        )
        return min(shapes, key=lambda shape: shape.false_positive_rate)

    @property
    def size(self) -> int:
        """The size of the bit array in bytes."""
        return self.words * _WORD_BITS // 8

    @property
    def false_positive_rate(self) -> float:
        """The expected false positive rate, assuming a Poisson number of keys per word."""
        load_factor = self.key_count / self.words
        probability = math.exp(-load_factor)
        true_negative_rate = 0.0
        for keys_in_word in range(16 * _WORD_BITS):
            fill_ratio = 1 - (1 - 1 / _WORD_BITS) ** (keys_in_word * self.bits_set)
            true_negative_rate += probability * (1 - fill_ratio**self.bits_set)
            probability *= load_factor / (keys_in_word + 1)
        return 1 - true_negative_rate

    def word_of(self, hashed_key: Column) -> Column:
        """Return the index of the word that a hashed key maps to."""
        return hashed_key.bitwiseAND(self.words - 1)

    def bits_of(self, hashed_key: Column) -> Column:
        """Return the bitmask for a hashed key, chosen independently of its word index."""

        def bit_mask(i: int) -> Column:
            position = shiftright(xxhash64(hashed_key), 6 * i).bitwiseAND(
                _WORD_BITS - 1
            )
            return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

        return reduce(
            lambda acc, i: acc.bitwiseOR(bit_mask(i)),
            range(1, self.bits_set),
            bit_mask(0),
        )


class BloomFilter:
    """A Bloom filter on a table's ``keys``, in shared storage. No task holds more than a page.

    Attributes:
        pages: One row per ``_page`` index, with its ``_words`` array.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], shape: FilterShape
    ) -> None:
        self.keys, self.shape = list(keys), shape
        hashed_key = key_hash(table, keys)
        masks = table.select(
            shape.word_of(hashed_key).alias("id"),
            shape.bits_of(hashed_key).alias("bits"),
        )
        zero_words = table.sparkSession.range(shape.words).withColumn(
            "bits", lit(0).cast("long")
        )
        words = stack(masks, zero_words).groupBy("id").agg(bit_or("bits").alias("bits"))
        sorted_words = sort_array(collect_list(struct("id", "bits")))["bits"]
        by_page = words.groupBy(shiftright("id", _PAGE_SHIFT).alias("_page"))
        self.pages = materialize(by_page.agg(sorted_words.alias("_words")))

    def sift(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key is in the table, plus false positives, without a shuffle."""
        return self.probe(df, "_passes").filter("_passes").drop("_passes")

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is true for the rows that `sift` keeps.

        The pages are broadcast regardless of configuration, because ``shape`` bounds their size.
        """
        hashed_key = key_hash(df, self.keys)
        word_index = self.shape.word_of(hashed_key)
        probes = df.withColumns(
            {
                "_page": shiftright(word_index, _PAGE_SHIFT),
                "_slot": word_index.bitwiseAND(2**_PAGE_SHIFT - 1).cast("int"),
                "_bits": self.shape.bits_of(hashed_key),
            }
        )
        matched_bits = get("_words", col("_slot")).bitwiseAND(col("_bits"))
        with_pages = probes.join(broadcast(self.pages), "_page")
        probed = with_pages.withColumn(output_col, matched_bits == col("_bits"))
        return probed.drop("_page", "_slot", "_bits", "_words")
