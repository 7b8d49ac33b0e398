"""Filter a feed by a key set too large for one Bloom filter, one range of days at a time.

Line keys include their day, so a row only needs to be tested against that day's keys. Consecutive
days are packed into *spans* whose keys fit one filter, and each span is filtered in a separate job.
For a feed partitioned by day, this reads each file at most once and uses one filter at a time, so
neither the broadcast size nor the fraction of rows shuffled grows with the length of a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillpoints.operators.bloom import BloomFilter, FilterShape
from tillpoints.operators.joins import BROADCAST_LIMIT
from tillpoints.operators.key_sets import BLOOM_FILTER_MAX_BYTES_SETTING, KeySet
from tillpoints.operators.partitions import find_file_scans
from tillpoints.session import new_temp_path

# At this many bits per key, the false positive rate is about 3%.
MIN_BITS_PER_KEY = 8


class DaySpan(NamedTuple):
    """An inclusive range of days, and the number of keys in it."""

    first_day: int
    last_day: int
    key_count: int

    def of(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``day`` falls within this span."""
        return df.filter(col("day").between(self.first_day, self.last_day))


def fits_filter(key_count: int, max_bytes: int) -> bool:
    """Return whether one filter can hold ``key_count`` keys with at least `MIN_BITS_PER_KEY`."""
    return (
        key_count * MIN_BITS_PER_KEY
        <= 8 * FilterShape.fitting(key_count, max_bytes).size
    )


def pack_days(keys_per_day: Iterable[tuple[int, int]], max_bytes: int) -> list[DaySpan]:
    """Pack days into the fewest spans that each fit a filter. An oversized day gets its own span."""
    spans: list[DaySpan] = []
    for day, count in sorted(keys_per_day):
        if spans and fits_filter(
            merged_count := spans[-1].key_count + count, max_bytes
        ):
            spans[-1] = DaySpan(spans[-1].first_day, day, merged_count)
        else:
            spans.append(DaySpan(day, day, count))
    return spans


def is_partitioned_by_day(df: DataFrame) -> bool:
    """Return whether ``df`` scans files partitioned by day, not a cache or unpartitioned files."""
    partition_cols = (
        scan.relation().partitionSchema().fieldNames() for scan in find_file_scans(df)
    )
    return any("day" in list(names) for names in partition_cols)


class SpanFilters:
    """One Bloom filter per span over a table's ``keys``, which must include a calendar ``day``.

    Attributes:
        filters: Maps each span to its Bloom filter, materialized in shared storage.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], max_bytes: int) -> None:
        spark = table.sparkSession
        dated_keys = table.select(*keys).dropna(subset="day")
        # Partition the keys by day too, so building all the filters reads them only once.
        temp_path = new_temp_path(spark, "keys")
        dated_keys.hint("rebalance", "day").write.partitionBy("day").parquet(temp_path)
        partitioned = spark.read.schema(dated_keys.schema).parquet(temp_path)
        self.filters = {
            span: BloomFilter(
                span.of(partitioned),
                keys,
                FilterShape.fitting(span.key_count, max_bytes),
            )
            for span in pack_days(
                partitioned.groupBy("day").count().collect(), max_bytes
            )
        }

    def sift(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the table, plus false positives, staged in shared storage."""
        if not self.filters:
            return df.limit(0)
        temp_path = new_temp_path(df.sparkSession, "sifted")
        paths = {span: f"{temp_path}/{span.first_day}" for span in self.filters}
        for span, bloom in self.filters.items():
            bloom.sift(span.of(df)).write.parquet(paths[span])
        return df.sparkSession.read.schema(df.schema).parquet(*paths.values())


class DailyKeySet(KeySet):
    """A `KeySet` whose keys include a calendar ``day``, and which scales to any number of days.

    Per-span filters apply only to input partitioned by day, since other input would need a full
    scan per span. Other input falls back to the single filter. The result is the same either way.
    """

    _overfull = False

    def _filter_for(self, key_count: int) -> BloomFilter | None:
        conf = self.table.sparkSession.conf
        self._max_bytes = int(
            conf.get(BLOOM_FILTER_MAX_BYTES_SETTING, str(BROADCAST_LIMIT))
        )
        self._overfull = not fits_filter(key_count, self._max_bytes)
        return super()._filter_for(key_count)

    @cached_property
    def _by_span(self) -> SpanFilters:
        return SpanFilters(self.table, self.keys, self._max_bytes)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, preserving duplicates. Null keys never match."""
        if self._overfull and is_partitioned_by_day(df):
            df = self._by_span.sift(df)
        return super().matching(df)
