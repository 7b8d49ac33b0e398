"""Assign documents to shards with Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (2016). Each shard's name determines a preference order over a prime number of slots, and
the shards claim their preferred free slot in round-robin order. Slot counts per shard differ by at
most one, and adding or removing a shard moves few documents between the remaining shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tillpoints.session import create_literal_df

SLOTS = 65_537

# The lookup table is broadcast, so its size is capped. This allows 100 slots each for 10,000 shards.
MAX_SLOTS = 2**20


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(count)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Yield all slots in a shard's preference order. Any stride works, as ``slots`` is prime."""
    offset = xxhash.xxh64_intdigest(shard.encode(), 1) % slots
    stride = xxhash.xxh64_intdigest(shard.encode(), 2) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def build_slot_table(shards: Iterable[str], slots: int = SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the input order."""
    shard_names = sorted(set(shards))
    if slots > MAX_SLOTS or not _is_prime(slots):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shard_names) <= slots:
        raise ValueError(f"{slots} slots need between 1 and {slots} shards")
    preferences = {name: slot_preferences(name, slots) for name in shard_names}
    slot_to_shard: dict[int, str] = {}
    for name in islice(cycle(shard_names), slots):
        slot_to_shard[
            next(slot for slot in preferences[name] if slot not in slot_to_shard)
        ] = name
    return [slot_to_shard[slot] for slot in range(slots)]


def _unique_column_name(name: str, columns: Iterable[str]) -> str:
    existing_names = {column.lower() for column in columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def place(
    docs: DataFrame,
    shards: Iterable[str],
    key: str = "doc_id",
    slots: int = SLOTS,
    names: tuple[str, str] = ("slot", "shard"),
) -> DataFrame:
    """Assign each row a slot and shard by hashing its ``key``, without a shuffle.

    The two columns are appended with the given ``names``. A name that collides with an existing
    column is suffixed with underscores, so no column is overwritten. Rows with equal keys share a
    shard, as do all rows with a null key. Document text is not inspected, so its length does not
    matter. Empty input produces empty output.
    """
    slot_col, shard_col = (_unique_column_name(name, docs.columns) for name in names)
    assignments = enumerate(build_slot_table(shards, slots))
    lookup_df = create_literal_df(
        docs.sparkSession, assignments, f"`{slot_col}` int, `{shard_col}` string"
    )
    slot = pmod(xxhash64(docs[key]), lit(slots))
    return docs.join(broadcast(lookup_df), slot == lookup_df[0])


def write_shards(
    docs: DataFrame, output_dir: str, shards: Iterable[str], **place_kwargs
) -> DataFrame:
    """Write the output of `place` as Parquet partitioned by shard, and return the written rows.

    Adaptive query execution splits a large shard across multiple tasks and files. Empty shards get
    no partition directory. Fails if ``output_dir`` already exists.
    """
    sharded_df = place(docs, shards, **place_kwargs)
    shard_col = sharded_df.columns[-1]
    sharded_df.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
