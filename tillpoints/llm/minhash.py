"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

A signature holds the lowest eight bits of each MinHash value (Li and König, "b-Bit Minwise
Hashing", 2010) and is split into chunks. By the pigeonhole principle, two signatures within the
*radius* differ in at most a few symbols of some chunk (Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing", 2012). Each chunk is indexed once per combination of error
positions, with those symbols masked out, so such signatures are guaranteed to share a key.

The join uses only signatures and clusters the close ones. Only the clustered texts are then reread,
and each link is verified against the full shingle sets. Exact duplicates go through both steps only
once, and both steps delegate oversized groups to `linking`.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, combinations, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillpoints.llm.anchoring import replicate_rows
from tillpoints.llm.linking import link_groups, with_roots
from tillpoints.llm.rows import map_texts, or_empty
from tillpoints.operators.joins import lookup
from tillpoints.operators.key_sets import KeySet
from tillpoints.session import as_table, materialize, get_shuffle_partitions

SYMBOL_BITS = 8

# Maximum probability that the Hamming distance cutoff rejects a true near-duplicate pair.
_NEGLIGIBLE_PROBABILITY = 1e-9

_SHINGLES_PER_STEP = 1024
_PROBES_PER_HOT_KEY = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and index settings for near-duplicate detection.

    With the defaults, a signature has 168 symbols and the radius is 47. The false negative rate is
    about 2e-9 at exactly 80% similarity, and far lower for more similar pairs. Check
    `miss_probability` when using other settings.

    Attributes:
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        chunk_symbols: Number of symbols in each of the signature's ``chunks``, at most seven.
        chunk_errors: Number of symbols in which two chunks may differ and still share a key.
        crowded: Approximate signature count at which a key is split as a hot key. Like the block
            sizes below, it affects the plan but never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 24
    chunk_symbols: int = 7
    chunk_errors: int = 1
    crowded: int = 256
    block_signatures: int = 2048
    block_shingles: int = 2**17

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )
        if not (0 < self.chunks and 0 <= self.chunk_errors < self.chunk_symbols <= 7):
            raise ValueError(
                "chunks have up to seven symbols, and fewer errors than symbols"
            )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The Hamming distance within which every pair of signatures shares a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def reach(self) -> int:
        """The maximum Hamming distance at which signatures that share a key are candidates."""
        distances = range(self.radius, self.symbols + 1)
        return next(
            dist
            for dist in distances
            if self._beyond(dist, self.symbols) <= _NEGLIGIBLE_PROBABILITY
        )

    @property
    def miss_probability(self) -> float:
        """An upper bound on the false negative rate for a pair at the similarity threshold."""
        index_miss_prob = (
            self._beyond(self.chunk_errors, self.chunk_symbols) ** self.chunks
        )
        return index_miss_prob + self._beyond(self.reach, self.symbols)

    def _beyond(self, max_errors: int, n_symbols: int) -> float:
        p_diff = (1 - self.percent / 100) * (1 - 2**-SYMBOL_BITS)
        counts = range(max_errors + 1, n_symbols + 1)
        return sum(
            math.comb(n_symbols, k) * p_diff**k * (1 - p_diff) ** (n_symbols - k)
            for k in counts
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """A column vector of odd multipliers, each of which permutes the 32-bit hashes."""
        factors = [
            xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(self.symbols)
        ]
        return np.array(factors, np.uint32)[:, None]

    def shingles(self, text: bytes) -> set[bytes]:
        """Return a UTF-8 text's distinct shingles. A text with too few words forms one shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(
            map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
        )

    def signature(self, shingles: set[bytes]) -> bytes:
        """Return the lowest byte of the minimum shingle hash under each permutation."""
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, shingles), np.uint32, len(shingles)
        )
        min_hashes = np.full(self.symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            permuted = self._factors * hashes[start : start + _SHINGLES_PER_STEP]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(np.uint8).tobytes()


def index_entries(signatures: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Explode each row into one index key (``group``) per ``payload`` chunk and error mask."""
    width = scheme.chunk_symbols
    symbol_mask = 2**SYMBOL_BITS - 1
    error_positions = combinations(range(width), scheme.chunk_errors)
    masks = [
        ~sum(symbol_mask << SYMBOL_BITS * pos for pos in errors)
        for errors in error_positions
    ]
    start = explode(sequence(lit(1), lit(scheme.symbols), lit(width)))
    chunk = conv(F.hex(substring("payload", col("start"), lit(width))), 16, 10).cast(
        "long"
    )
    key = xxhash64("start", "mask", col("chunk").bitwiseAND(col("mask")))
    return (
        signatures.withColumn("start", start)
        .withColumn("chunk", chunk)
        .withColumn("mask", explode(lit(masks).cast("array<long>")))
        .select(key.alias("group"), *signatures.drop("payload").columns)
    )


class _HammingMatcher:
    """Matches signatures that differ in at most ``max_distance`` symbols."""

    def __init__(self, max_distance: int, signatures: Sequence[bytes]) -> None:
        self._reach = max_distance
        self._symbols = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )

    def shortlist(self, index: int, others: np.ndarray) -> np.ndarray:
        mismatches = (self._symbols[others] != self._symbols[index]).view(np.uint8)
        return others[mismatches.sum(axis=1, dtype=np.uint16) <= self._reach]

    def confirms(self, index: int, other: int) -> bool:
        return True


class _JaccardMatcher:
    """Matches texts whose full shingle sets meet the Jaccard similarity threshold."""

    def __init__(self, scheme: MinHashConfig, texts: Sequence[bytes]) -> None:
        self._percent = scheme.percent
        self._sets = [scheme.shingles(text) for text in texts]
        doc_frequencies = Counter(chain.from_iterable(self._sets))
        shared_shingles = {
            shingle for shingle, count in doc_frequencies.items() if count > 1
        }
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._shareable = np.array(
            [len(shingles & shared_shingles) for shingles in self._sets]
        )

    def _suffices(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self._percent * (size_sum - overlap)

    def shortlist(self, index: int, others: np.ndarray) -> np.ndarray:
        # A pair's overlap is bounded by how many shingles each text shares with others in the tile.
        max_overlap = np.minimum(self._shareable[others], self._shareable[index])
        return others[
            self._suffices(max_overlap, self._sizes[others] + self._sizes[index])
        ]

    def confirms(self, index: int, other: int) -> bool:
        left, right = self._sets[index], self._sets[other]
        return self._suffices(len(left & right), len(left) + len(right))


def cluster_signatures(signatures: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Cluster signatures (``node``, ``payload``) with a Hamming join, in `link_groups` format.

    Any two signatures within ``scheme.radius`` end up in the same component.
    """
    # Detect hot keys on a hash-based sample of the signatures, before the large shuffle.
    stride = max(scheme.crowded // _PROBES_PER_HOT_KEY, 1)
    sample = signatures.filter(pmod(xxhash64("payload", "node"), lit(stride)) == 0)
    size = col("count") * stride
    hot_keys = (
        index_entries(sample, scheme)
        .groupBy("group")
        .count()
        .filter(size >= scheme.crowded)
    )
    hot_keys = hot_keys.select(
        "group", ceil(size / scheme.block_signatures).alias("blocks")
    )
    matcher_factory = partial(_HammingMatcher, scheme.reach)
    explode_groups = partial(index_entries, scheme=scheme)
    return link_groups(
        signatures, explode_groups, hot_keys, signatures, matcher_factory
    )


def _text_digest() -> Column:
    return unhex(sha2(or_empty("text"), 256)).alias("digest")


def _compute_signatures(docs: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Replace each row's text with its ``digest``, ``n_shingles`` and ``signature``."""

    def sketch_text(text: bytes) -> tuple[int, bytes | None]:
        shingles = scheme.shingles(text)
        return len(shingles), scheme.signature(shingles) if shingles else None

    texts = docs.withColumns(
        {"digest": _text_digest(), "text": or_empty("text").cast("binary")}
    )
    df = map_texts(
        texts, ["text"], lambda: sketch_text, "n_shingles long, signature binary"
    )
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def _find_candidates(texts: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Return the distinct texts in non-singleton clusters, with the cluster id as ``group``."""
    clusters = cluster_signatures(
        texts.select("node", col("signature").alias("payload")), scheme
    )
    endpoints = explode(array("node", "root")).alias("node")
    members = (
        clusters.select(endpoints, "root")
        .groupBy("node")
        .agg(F.min("root").alias("group"))
    )
    return texts.drop("signature").join(members, "node")


def _verify_candidates(
    docs: DataFrame, texts: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    candidate_keys = KeySet(_find_candidates(texts, scheme), ["digest"])
    payload = col("text").cast("binary").alias("payload")
    matched = candidate_keys.matching(docs.select(_text_digest(), payload))
    candidates = as_table(
        matched.dropDuplicates(["digest"]).join(candidate_keys.table, "digest")
    )
    n_blocks = ceil(F.sum("n_shingles") / scheme.block_shingles).alias("blocks")
    return link_groups(
        candidates.select("node", "group"),
        lambda df: df,
        candidates.groupBy("group").agg(n_blocks).filter("blocks > 1"),
        candidates.select("node", "payload"),
        partial(_JaccardMatcher, scheme),
    )


def _with_components(docs: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Return the `_compute_signatures` rows with a ``root`` that identifies their component."""
    df = _compute_signatures(docs, scheme)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    by_text = df.dropna(subset="signature").groupBy("digest", "signature", "n_shingles")
    # Repartition first: a checkpoint keeps its partitions, and each row will explode into hundreds.
    texts = materialize(
        by_text.agg(F.min("serial").alias("node")).repartition(n_partitions, "node")
    )
    rooted = with_roots(
        texts.select("digest", "node"), _verify_candidates(docs, texts, scheme)
    )
    joined_df = lookup(df.drop("signature"), rooted.drop("node"), ["digest"]).drop(
        "digest"
    )
    return as_table(joined_df.withColumn("root", coalesce("root", "serial")))


def find_similar_groups(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A null or blank text has no
    shingles and matches nothing. The ``scheme.percent`` threshold is inclusive. ``component_id`` is
    the smallest id in the component, or null if all its ids are null, and rows with that id are
    marked ``kept``. Duplicate rows are preserved, and empty input gives empty output. Columns other
    than ``doc_id`` and ``text`` are ignored. Texts are never truncated, and a text's shingles need
    up to 25x its size in task memory.
    """
    df = _with_components(docs.select("doc_id", "text"), scheme)
    component_ids = df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return lookup(df, component_ids, ["root"]).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per `find_similar_groups` component, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """

    def assign_copy_counts(keyed_df: DataFrame) -> DataFrame:
        df = _with_components(keyed_df, scheme)
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "serial")
        representatives = df.groupBy("root").agg(F.min(sort_key).alias("first"))
        copy_count = (sort_key == col("first")).cast("int")
        return lookup(df, representatives, ["root"]).withColumn("copies", copy_count)

    return replicate_rows(docs, ["doc_id"], assign_copy_counts)
