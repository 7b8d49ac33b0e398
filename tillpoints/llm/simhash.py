"""Near-duplicate detection using SimHash and a covering family of bit masks.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit
position is assigned a non-zero vector of radius + 1 bits, and each non-zero vector v defines a mask
of the positions whose vector has an odd dot product with v. For any set of radius vectors, some v
is orthogonal to all of them, so two fingerprints within the radius match under at least one mask.

Only distinct fingerprints are bucketed. A hot bucket is split with a second covering family over
the bits outside its mask, which loses no edges and caps a bucket at 2**16 fingerprints at radius 4.
Buckets emit spanning trees rather than all pairs, and Spark merges them into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillpoints.llm.anchoring import replicate_rows
from tillpoints.llm.rows import map_batches, map_texts, or_empty
from tillpoints.operators.components import find_component_roots
from tillpoints.operators.joins import lookup, materialize_lookup
from tillpoints.session import create_literal_df, materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42

# Each increment of the radius doubles the number of masks and shuffled rows.
MAX_RADIUS = 7

# Approximate size at which a bucket is split. Affects the query plan but not the result.
HOT_BUCKET_SIZE = 2048
_PROBES_PER_HOT_BUCKET = 32

_SHINGLES_PER_BLOCK = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks, one of which excludes any ``radius`` bits outside ``base_mask``."""
    vectors = range(1, 2 ** (radius + 1))
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    free_bits = list(zip((bit for bit in bits if not bit & base_mask), cycle(vectors)))
    masks = (
        base_mask
        | sum(
            bit
            for bit, bit_vector in free_bits
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return list(dict.fromkeys(masks))


def _bucket() -> Column:
    return xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket")


def buckets(
    distinct_df: DataFrame, radius: int = RADIUS, crowded: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Group fingerprints into ``members`` lists so that any two within the radius share a list."""
    masks = covering_masks(radius)
    exploded_mask = explode(lit(masks).cast("array<long>")).alias("mask")
    bucketed_df = distinct_df.select("fingerprint", exploded_mask).select(
        "*", _bucket()
    )

    # Detect hot buckets from a hash-based sample of the fingerprints, before the main shuffle.
    sample_interval = max(crowded // _PROBES_PER_HOT_BUCKET, 1)
    sample_df = bucketed_df.filter(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    )
    hot_buckets_df = materialize_lookup(
        sample_df.groupBy("bucket")
        .count()
        .filter(col("count") * sample_interval >= crowded)
    )
    refined_masks_df = create_literal_df(
        distinct_df.sparkSession,
        [(mask, covering_masks(radius, mask)) for mask in masks],
        "mask long, finer array<long>",
    )
    final_masks = when(col("count").isNull(), array("mask")).otherwise(col("finer"))
    return (
        lookup(bucketed_df, hot_buckets_df, ["bucket"])
        .join(broadcast(refined_masks_df), "mask")
        .select("fingerprint", explode(final_masks).alias("mask"))
        .select("fingerprint", _bucket())
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of left and right nodes, compressing paths so every node points to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[disjoint]], roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(member_lists: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return a spanning forest of same-bucket pairs within the radius (at most one edge per node)."""
    members = member_lists.flatten().to_numpy()
    sizes = member_lists.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    active = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < bucket_ends[active]]
        diff_bits = (members[active] ^ members[active + offset]).view(np.uint64)
        matches = active[np.bitwise_count(diff_bits) <= radius]
        _union_roots(roots, node_ids[matches], node_ids[matches + offset])
    non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"node": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
    )


def _with_components(
    docs: DataFrame, shingle_words: int, radius: int, crowded: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"a shingle needs a word, and the radius must be from 0 to {MAX_RADIUS}"
        )

    def compute_fingerprint(text: bytes) -> tuple[int]:
        return (fingerprint(text, shingle_words),)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_spanning_edges(batch["members"], radius) for batch in batches)

    texts_df = docs.withColumn("text", or_empty("text").cast("binary"))
    hashed_df = materialize(
        map_texts(texts_df, ["text"], lambda: compute_fingerprint, "fingerprint long")
    )
    distinct_df = materialize(hashed_df.select("fingerprint").distinct())
    edges_df = map_batches(
        buckets(distinct_df, radius, crowded), build_edges, "node long, other long"
    )
    roots_df = find_component_roots(edges_df).withColumnRenamed("node", "fingerprint")
    joined_df = lookup(hashed_df, roots_df, ["fingerprint"])
    new_columns = {
        "root": coalesce("root", "fingerprint"),
        "serial": monotonically_increasing_id(),
    }
    return materialize(joined_df.withColumns(new_columns))


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    crowded: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (hex) and ``component_id`` for each row of ``docs``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Text shorter than a shingle is
    treated as a single shingle. Null or blank text has fingerprint 0, which is matched like any
    other. Tied bits are set to 0. Fingerprints are connected if their Hamming distance is at most
    ``radius``. The component ID is the smallest ``doc_id``, or null if all its IDs are null.

    Duplicate rows each produce an output row. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input produces no rows. Text is never truncated and needs about 15 times its
    size in memory.
    """
    components_df = _with_components(
        docs.select("doc_id", "text"), shingle_words, radius, crowded
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return lookup(components_df, component_ids_df, ["root"]).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to one row per `near_copy_groups` component, leaving all columns unchanged.

    Keeps the row with the smallest ID. Null IDs sort last, and a hash of the text breaks ties.
    """

    def assign_copy_counts(keyed_df: DataFrame) -> DataFrame:
        components_df = _with_components(
            keyed_df, shingle_words, radius, HOT_BUCKET_SIZE
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "serial")
        canonical_df = components_df.groupBy("root").agg(F.min(sort_key).alias("first"))
        copy_count = (sort_key == col("first")).cast("int")
        return lookup(components_df, canonical_df, ["root"]).withColumn(
            "copies", copy_count
        )

    return replicate_rows(docs, ["doc_id"], assign_copy_counts)
