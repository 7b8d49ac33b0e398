"""Exact deduplication by exchanging Golomb-coded fingerprints.

The algorithm follows Sanders, Schlag and Mueller, "Communication Efficient Algorithms for
Fundamental Big Data Problems" (2013):

1. Each partition sorts short fingerprints of its texts and sends each compressed range to its owner.
2. An owner replies to each message with a bitmap of the fingerprints that it has seen more than once.
3. The bitmaps return to their source partitions. Rows whose bit is clear are unique. The others are
   *duplicate candidates*, and only their texts are shuffled and compared byte by byte.

Non-candidate texts are never shuffled, regardless of corpus size. A message contains a fingerprint
at most twice, and candidates are pre-aggregated before the shuffle, so a large duplicate group does
not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillpoints.llm import golomb
from tillpoints.llm.anchoring import AnchoredTable, zip_dataframes
from tillpoints.llm.rows import arrow_schema, map_batches, or_empty, to_batch
from tillpoints.operators.joins import lookup
from tillpoints.session import materialize, get_shuffle_partitions

# Fingerprint bits beyond those needed for the row count. The false positive rate is about 2**-10.
SPARE_BITS = 10

# Bounds the memory used by each fingerprint range's owner.
ROWS_PER_OWNER = 2_000_000

_MESSAGE_KEY = ["home", "message"]
_OUTBOX_SCHEMA = (
    "home int, message int, owner long, code binary, keys array<long>, bits array<int>"
)


def _encode_messages(keys: np.ndarray, range_size: int) -> Iterator[tuple]:
    """Split sorted fingerprints by owner, yielding (owner, payload, row keys, row bit indices)."""
    owners, starts = np.unique(keys // range_size, return_index=True)
    for owner, owner_keys in zip(owners.tolist(), np.split(keys, starts[1:])):
        distinct_keys, counts = np.unique(owner_keys, return_counts=True)
        message_keys = np.repeat(distinct_keys, np.minimum(counts, 2))
        bit_indices = np.searchsorted(message_keys, owner_keys).astype(np.int32)
        yield owner, golomb.encode(message_keys % range_size), owner_keys, bit_indices


def _build_reply_bitmaps(inbox: pa.Table) -> pa.Table:
    """Build a bitmap of duplicate fingerprints for each message that an owner received."""
    decoded = [golomb.decode(payload) for payload in inbox["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(keys) for keys in decoded])[:-1]
    )
    bitmaps = [
        np.packbits(mask, bitorder="little").tobytes() for mask in duplicate_masks
    ]
    return inbox.select(_MESSAGE_KEY).append_column(
        "bitmap", pa.array(bitmaps, pa.binary())
    )


def build_outboxes(senders: AnchoredTable, range_size: int) -> DataFrame:
    """Build each partition's numbered messages, preserving partitioning and row order."""
    schema = arrow_schema(_OUTBOX_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_count = 0
        for batch in batches:
            source_partition = batch["home"][0].as_py()
            messages = _encode_messages(batch["key"].to_numpy(), range_size)
            rows = [
                (source_partition, i, *message)
                for i, message in enumerate(messages, message_count)
            ]
            message_count += len(rows)
            yield to_batch(rows, schema)

    return materialize(
        map_batches(
            senders.rows.select("home", "key"), encode_partition, _OUTBOX_SCHEMA
        )
    )


def flag_duplicate_candidates(
    docs: DataFrame, spare_bits: int = SPARE_BITS
) -> DataFrame:
    """Return each input ``row`` as a struct with its fingerprint ``key`` and ``is_suspect`` flag."""
    row_count = docs.count()
    fingerprint_bits = min(max(row_count.bit_length() + spare_bits, 1), 62)
    fingerprint = shiftrightunsigned(xxhash64(or_empty("text")), 64 - fingerprint_bits)
    if not row_count:
        empty_df = docs.select(struct("*"), fingerprint, lit(False))
        return empty_df.toDF("row", "key", "is_suspect")
    num_owners = max(
        get_shuffle_partitions(docs.sparkSession), -(-row_count // ROWS_PER_OWNER)
    )

    senders = AnchoredTable(docs, fingerprint)
    outbox = build_outboxes(senders, range_size=-(-(2**fingerprint_bits) // num_owners))
    inboxes = outbox.select(*_MESSAGE_KEY, "owner", "code").groupBy("owner")
    replies = inboxes.applyInArrow(
        _build_reply_bitmaps, "home int, message int, bitmap binary"
    )
    outbox_with_replies = zip_dataframes(outbox, senders.sent_home(replies, "message"))

    byte_expr = "int(conv(hex(substring(right.bitmap, int(bit DIV 8) + 1, 1)), 16, 10))"
    is_candidate = expr(
        f"transform(left.bits, bit -> getbit({byte_expr}, bit % 8) = 1)"
    )
    candidate_flags = inline(arrays_zip("left.keys", is_candidate)).alias(
        "key", "is_suspect"
    )
    return senders.beside(outbox_with_replies.select(candidate_flags), "is_suspect")


def copy_groups(docs: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to its group of byte-identical texts.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``text_sha256``. Null text is treated as empty, and a null id ranks below all others.
    Duplicate rows are each counted and get the same result. Empty input gives empty output, and
    other columns are ignored. Texts are compared in full, using a few times their size in memory.
    """
    flagged_docs = flag_duplicate_candidates(
        docs.select("doc_id", or_empty("text").alias("text")), spare_bits
    )
    hashed_docs = materialize(
        flagged_docs.select(
            "row.doc_id",
            sha2("row.text", 256).alias("text_sha256"),
            when(col("is_suspect"), col("row.text")).alias("suspect_text"),
        )
    )
    candidates = hashed_docs.filter("suspect_text IS NOT NULL")
    groups = candidates.groupBy("suspect_text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified_docs = lookup(candidates, groups, ["suspect_text"])
    unique_docs = hashed_docs.filter("suspect_text IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_docs.unionByName(verified_docs).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_copies(docs: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id in each `copy_groups` group.

    If several rows share the group's largest id, only one of them is kept.
    """
    flagged_docs = flag_duplicate_candidates(docs, spare_bits)
    deduplicated = (
        flagged_docs.filter("is_suspect")
        .groupBy("key", or_empty("row.text"))
        .agg(max_by("row", struct("row.doc_id")).alias("row"))
    )
    return (
        flagged_docs.filter("NOT is_suspect")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
