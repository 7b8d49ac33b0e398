"""Mix sources to target weights using systematic sampling.

Each source is assigned a target word count. Its documents are sorted, a seeded offset is added to
the cumulative sum of their expected copy counts, and a document is emitted once for each integer
boundary the sum crosses at that row. Each document's copy count is therefore its expected count
rounded up or down. Sorting by ascending length keeps a source's sampled word count within one
longest-document length of its target.

Cumulative sums are range-partitioned, so one source may hold most of the corpus. Sources are never
collected to the driver, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillpoints.llm.anchoring import content_key, replicate_rows
from tillpoints.llm.rows import WORD, or_empty
from tillpoints.operators.joins import lookup, materialize_lookup
from tillpoints.operators.ranking import with_row_number, with_running_totals
from tillpoints.session import materialize

# Use fixed-point expected counts and offsets so rounding errors cannot shift a sampling boundary.
_DIGITS = 12
_FIXED_POINT = f"decimal({_DIGITS + 6}, {_DIGITS})"

_ID_COLUMNS = ["doc_id", "source"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence
    assigned cyclically to the sources in code point order, nulls last. The mix targets ``share``
    times the corpus word count and includes each document at most ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a share of 0 or more, and at least one epoch"
            )

    def weight(self, source: Column, position: Column) -> Column:
        """Return a source's weight, given its 1-based position among all sources."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), w) for name, w in self.weights.items()
            )
            return coalesce(*cases, lit(0)).cast("double")
        return lit([float(w) for w in self.weights])[(position - 1) % len(self.weights)]


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by weight, redistributing any excess over a source's cap."""
    cap = (col("source_size") * config.max_epochs).cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = (total_words * config.share - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _build_source_plans(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, expected copies per document, offset and preceding row count."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("docs")
    )
    running_totals = with_running_totals(
        totals,
        [asc_nulls_last("source")],
        {"position": lit(1), "docs_so_far": col("docs")},
    )
    weight = config.weight(col("source"), col("position"))
    sources = _with_targets(
        materialize(running_totals.withColumn("weight", weight)), config
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0))
    offset = pmod(xxhash64(lit(config.seed), "source"), lit(10**_DIGITS)) / 10**_DIGITS
    return sources.select(
        "source",
        "source_size",
        "target",
        expected.cast(_FIXED_POINT).alias("expected"),
        offset.cast(_FIXED_POINT).alias("offset"),
        (col("docs_so_far") - col("docs")).alias("docs_before"),
    )


def _sample_documents(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(or_empty("text"), lit(WORD)).cast("long")
    doc_sizes = materialize(keyed_docs.withColumn("size", word_count).drop("text"))
    ranked = with_row_number(doc_sizes, [asc_nulls_last("source"), "size", "key"])

    # Wrap the source in a struct to make the join key null-safe.
    join_key = {"boxed_source": struct("source")}
    plans = (
        materialize_lookup(_build_source_plans(doc_sizes, config))
        .withColumns(join_key)
        .drop("source")
    )
    # The expected count is constant within a source, so the prefix sum reduces to a product.
    rank_in_source = (col("position") - col("docs_before")).cast("decimal(15, 0)")
    prefix_sum = rank_in_source * col("expected") + col("offset")
    copies = (floor(prefix_sum) - floor(prefix_sum - col("expected"))).cast("int")
    return lookup(ranked.withColumns(join_key), plans, list(join_key)).withColumn(
        "copies", copies
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute the sampling plan for each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``, ``taken``
    (words across all copies), ``copies`` and ``source``. The result is independent of row order.

    Null text has size 0, and a source with no words is not sampled. Null is treated as a regular
    source. Ties on size are broken by a hash of id and text; rows with null or duplicate ids are
    sampled separately. Empty input returns no rows, and other columns are ignored. Texts are never
    truncated, and counting uses about 20x the text size in memory.
    """
    sampled_words = (col("size") * col("copies")).alias("taken")
    keyed_docs = docs.select(*_ID_COLUMNS, "text", content_key(*_ID_COLUMNS))
    return _sample_documents(keyed_docs, config).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mixed corpus by replicating rows according to `plan_mix`, keeping all columns."""
    return replicate_rows(
        docs, _ID_COLUMNS, lambda keyed_docs: _sample_documents(keyed_docs, config)
    )
