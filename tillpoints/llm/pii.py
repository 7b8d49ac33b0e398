"""Detect PII by bootstrapping context patterns from well-formed identifiers.

Rules match the *seeds*: e-mail addresses, IP addresses, card numbers and international phone
numbers. The one or two words before or after a mention, its *cues*, define its *patterns*. Patterns
and distinct identifiers (*instances*) form a graph, which Spark scores iteratively as in Agichtein
and Gravano, "Snowball" (2000): a pattern is trusted if most of its instances are labelled with the
same kind. That label propagates to its unlabelled instances, which then support further patterns.

For example, "call me on" is learned from ``+1 555 010 0199`` and then matches ``555-0142``. A cue
like "the" matches nothing, because too few of its corpus-wide occurrences are next to an identifier.

Texts are scanned twice and never shuffled, and the graph is never collected to the driver.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillpoints.llm.identifiers import PII_KINDS, find_mentions
from tillpoints.llm.rows import map_batches, map_texts, or_empty
from tillpoints.operators.joins import lookup
from tillpoints.session import materialize, new_temp_path

_MENTIONS_SCHEMA = """mentions array<struct<
    start int, end int, kind string, instance long,
    patterns array<struct<cue long, comes_first boolean>>
>>"""

# Cues contain only letters: lowercase A-Z and treat ASCII non-letters as word separators.
_CUE_BYTES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
).lower()
_CONTEXT_CHARACTERS = 80
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Store confidences as decimals so their sums do not depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A trusted pattern needs ``min_support`` labelled instances of one kind, and an identifier next
    to at least ``min_specificity`` of its cue's occurrences. Its confidence is the summed confidence
    of those instances divided by its instance count plus one, with unknowns weighted by
    ``unknown_weight``.

    Propagation runs until no new instances are labelled, unless ``iterations`` sets a limit.

    ``cue_filter_bits`` is the size of the broadcast bitmap used to skip irrelevant cues. An
    undersized bitmap increases shuffle volume but does not affect the results.
    """

    iterations: int | None = None
    min_support: int = 3
    min_specificity: float = 0.2
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    cue_filter_bits: int = 2**26


def _hash_cues(words: list[bytes]) -> np.ndarray:
    """Return the unigram hashes followed by the bigram hashes."""
    unigrams = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.concatenate(
        [unigrams, unigrams[:-1] * _PAIR_MULTIPLIER + unigrams[1:]]
    ).view(np.int64)


def _split_cue_words(text: bytes) -> list[bytes]:
    return text.translate(_CUE_BYTES).split()


def _extract_patterns(before: str, after: str) -> list[tuple[int, bool]]:
    left = _split_cue_words(before.encode())
    right = _split_cue_words(after.encode())
    phrases = [(left[-width:], True) for width in (1, 2) if width <= len(left)]
    phrases += [(right[:width], False) for width in (1, 2) if width <= len(right)]
    return [(int(_hash_cues(words)[-1]), comes_first) for words, comes_first in phrases]


def _scan_mentions(text: str) -> tuple[list[tuple]]:
    """Extract mentions and their patterns. Context windows stop at adjacent mentions."""
    mentions, records = list(find_mentions(text)), []
    prev_ends = [0, *(mention.end for mention in mentions)]
    next_starts = [*(mention.start for mention in mentions[1:]), len(text)]
    for (start, end, kind), prev_end, next_start in zip(
        mentions, prev_ends, next_starts
    ):
        before = text[max(prev_end, start - _CONTEXT_CHARACTERS) : start]
        after = text[end : min(next_start, end + _CONTEXT_CHARACTERS)]
        digest = xxhash.xxh64_digest(text[start:end].lower().encode())
        instance = int.from_bytes(digest, signed=True)
        records.append((start, end, kind, instance, _extract_patterns(before, after)))
    return (records,)


def _count_cues(docs: DataFrame, candidates: DataFrame, filter_bits: int) -> DataFrame:
    """Count corpus-wide ``occurrences`` of each candidate ``cue`` and any bitmap false positives."""
    bitmap = np.zeros(-(-filter_bits // 64), np.int64)
    set_bits = (
        candidates.groupBy(pmod(shiftright("cue", 6), lit(len(bitmap))).alias("at"))
        .agg(expr("bit_or(shiftleft(1L, int(cue & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_batch_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cues = np.concatenate(
                [
                    _hash_cues(_split_cue_words(text))
                    for text in batch["text"].to_pylist()
                ]
            )
            in_bitmap = (
                bitmap_bc.value[(cues >> 6) % len(bitmap_bc.value)] >> (cues & 63) & 1
            )
            unique_cues, occurrences = np.unique(
                cues[in_bitmap == 1], return_counts=True
            )
            yield pa.record_batch({"cue": unique_cues, "occurrences": occurrences})

    texts = docs.select(or_empty("text").cast("binary").alias("text"))
    counts = map_batches(texts, count_batch_cues, "cue long, occurrences long")
    return counts.groupBy("cue").agg(F.sum("occurrences").alias("occurrences"))


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build edges (``pattern``, ``instance``, seed ``kind``) for patterns that could add labels."""
    edges = materialize(
        mentions.select("instance", "kind", inline("patterns"))
        .groupBy(xxhash64("cue", "comes_first").alias("pattern"), "cue", "instance")
        .agg(count("*").alias("mentions"), F.min(_kind_rank(col("kind"))).alias("kind"))
    )
    candidates = materialize(
        edges.groupBy("pattern", "cue")
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("instances"),
            count("kind").alias("seeds"),
        )
        .filter(
            (col("instances") > config.min_support) & (col("seeds") < col("instances"))
        )
    )
    stats = lookup(
        candidates, _count_cues(docs, candidates, config.cue_filter_bits), ["cue"]
    )
    specific_patterns = stats.filter(
        col("mentions") >= config.min_specificity * col("occurrences")
    )
    confidence = (
        when(col("kind").isNotNull(), 1).cast(_CONFIDENCE_TYPE).alias("confidence")
    )
    return lookup(edges, specific_patterns, ["pattern"], "semi").select(
        "pattern", "instance", "kind", confidence
    )


def _infer_instances(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Run one iteration, picking the ``best`` trusted prediction per unlabelled ``instance``."""
    total_confidence = F.sum("confidence")
    trials = (
        total_confidence + config.unknown_weight * (count("*") - total_confidence) + 1
    )

    def score_kind(kind: int) -> Column:
        kind_confidence = when(col("kind") == kind, col("confidence"))
        confidence = (F.sum(kind_confidence) / trials).cast(_CONFIDENCE_TYPE)
        is_trusted = (count(kind_confidence) >= config.min_support) & (
            confidence >= config.min_confidence
        )
        prediction = struct(confidence.alias("confidence"), lit(kind).alias("kind"))
        return when(is_trusted, prediction)

    predictions = (score_kind(kind) for kind in range(len(PII_KINDS)))
    trusted = (
        graph.groupBy("pattern").agg(greatest(*predictions).alias("claim")).dropna()
    )
    unlabelled = graph.filter(isnull("kind"))
    matches = lookup(unlabelled, trusted, ["pattern"], "inner")
    return matches.groupBy("instance").agg(F.max("claim").alias("best"))


def _propagate_labels(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Propagate labels and return the ``kind`` and ``confidence`` of each labelled ``instance``.

    Convergence is guaranteed because every iteration but the last labels at least one new instance.
    """
    spark = graph.sparkSession
    graph = materialize(graph)
    temp_dir = new_temp_path(spark, "vouched")
    for iteration in itertools.islice(itertools.count(), config.iterations):
        # Write to Parquet: a checkpoint keeps Spark's size estimate, whose digits triple per iteration.
        inferred = _infer_instances(graph, config)
        inferred.write.parquet(f"{temp_dir}/{iteration}")
        new_labels = spark.read.schema(inferred.schema).parquet(
            f"{temp_dir}/{iteration}"
        )
        if new_labels.isEmpty():
            break
        updates = {
            name: coalesce(name, f"best.{name}") for name in ("kind", "confidence")
        }
        graph = materialize(
            lookup(graph, new_labels, ["instance"]).withColumns(updates).drop("best")
        )
    by_instance = graph.dropna().groupBy("instance")
    return by_instance.agg(F.max(struct("confidence", "kind")).alias("belief"))


def _kind_rank(kind: Column) -> Column:
    return (array_position(lit(list(PII_KINDS)), kind) - 1).cast("int")


def _build_span(mention: Column, kind: Column, confidence: Column) -> Column:
    return struct(
        mention.start.alias("start"),
        kind.alias("kind"),
        mention.end.alias("end"),
        confidence.cast("double").alias("confidence"),
        mention.kind.isNotNull().alias("is_seed"),
    )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect PII in ``docs`` (``doc_id``, ``text``), returning ``doc_id`` and ``spans`` per row.

    A span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``confidence``
    and ``is_seed``. Spans are sorted by start, then by kind in `PII_KINDS` order. Seeds are always
    included, with confidence 1. An identifier discovered by a pattern is tagged wherever it occurs;
    ties on confidence go to the later kind.

    Null or empty text has no spans. Rows with null or duplicate ids each get their own result, and
    duplicate texts add no support to a pattern. Empty input returns no rows, and other columns are
    ignored. Texts are never truncated, and scanning uses about 20x the text size in memory.
    """
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    scanned = materialize(
        map_texts(texts, ["text"], lambda: _scan_mentions, _MENTIONS_SCHEMA).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    mentions = scanned.select("serial", explode("mentions").alias("mention"))
    labels = _propagate_labels(
        _build_pattern_graph(docs, mentions.select("mention.*"), config), config
    )

    candidates = mentions.filter("mention.kind IS NULL").select("*", "mention.instance")
    inferred_span = _build_span(
        col("mention"), col("belief.kind"), col("belief.confidence")
    )
    discovered = (
        lookup(candidates, labels, ["instance"], "inner")
        .groupBy("serial")
        .agg(collect_list(inferred_span).alias("discovered"))
    )
    seeds = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: _build_span(mention, _kind_rank(mention.kind), lit(1)),
    )
    spans = transform(
        sort_array(concat(seeds, coalesce("discovered", array()))),
        lambda span: span.withField("kind", lit(list(PII_KINDS))[span.kind]),
    )
    return lookup(scanned, discovered, ["serial"]).select(
        "doc_id", spans.alias("spans")
    )


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or spans is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, e.g. ``<EMAIL>``. Return null if either input is null."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return arrow_udf(redact_batch, "string")(text, spans)
