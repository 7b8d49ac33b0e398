"""Quality filtering by hashed n-gram likelihood ratio, using only Spark SQL functions.

Two multinomials are fitted over hashed unigrams and bigrams: one on trusted documents and one on
the raw corpus. A document's score is its log-likelihood ratio per n-gram (the importance weight of
Xie et al., "Data Selection for Language Models via Importance Resampling", 2023, divided by its
length). Documents are filtered by length and repetition heuristics, then by a fixed threshold.

Counts are not deduplicated, so a heavily duplicated text inflates its own raw n-gram counts and
gets a low ratio, whether it is spam or popular high-quality text. To distinguish the two, a text is
exempt from the threshold if it is nearly as likely as trusted text under the trusted multinomial.

Counting shuffles one row per bucket per task. Scoring is a projection.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillpoints.llm.rows import WORD, or_empty
from tillpoints.operators.key_sets import KeySet
from tillpoints.session import run_concurrently

BUCKETS = 2**16
PSEUDO_COUNT = 2.0
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# In nats per n-gram. Text that is equally common in both corpora, or unseen in both, scores about
# 0; a document is dropped only if its n-grams are underrepresented in the trusted corpus. The margin
# allows for small trusted corpora, which also lack the rarer n-grams of good text.
THRESHOLD = -0.5

# Familiarity is the trusted log-likelihood per n-gram, scaled so that random n-grams score 0 and
# held-out trusted text scores 1. At or above this value, a low ratio is attributed to duplication.
# The per-n-gram standard deviation is about 1, so n n-grams get a standard-error margin of n ** -0.5.
FAMILIARITY_THRESHOLD = 2 / 3

# Tokenize punctuation runs separately, since they carry more signal than the adjacent words.
_TOKEN = r"\p{javaLetterOrDigit}+|[^\s\p{javaLetterOrDigit}]+"
_SYMBOL = r"[#*$%&|<>]"

# Store weights as integer thousandths so their sums are exact.
_WEIGHT_SCALE = 1000


class Weights(NamedTuple):
    """Per-bucket n-gram weights for the log-ratio and familiarity scores, in thousandths."""

    log_ratio: Sequence[int]
    familiarity: Sequence[int] = (0,)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the optimizer inlines columns."""
    return transform(array(value), lambda bound: body(bound))[0]


def _pair_hashes(items: Column, step: int = 1) -> Column:
    """Hash each item with the item ``step`` positions later, or alone if there is none."""
    shifted = F.slice(items, step + 1, size(items))
    return zip_with(items, shifted, lambda first, second: F.hash(first, second))


def _token_hashes(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(_TOKEN), 0), lambda token: F.hash(token)
    )


def ngram_hashes(text: Column) -> Column:
    """Return unigram and bigram hashes, pairing the last token with the end of the text."""
    return _let(
        _token_hashes(text), lambda unigrams: concat(unigrams, _pair_hashes(unigrams))
    )


def _bucket(ngram_hash: Column, buckets: int) -> Column:
    if buckets.bit_count() != 1:
        raise ValueError("the number of buckets must be a power of two")
    return ngram_hash.bitwiseAND(buckets - 1)


def filter_labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to the ids that have ``quality`` 1 in ``labels``.

    If there are too many ids to broadcast, a Bloom filter prunes other texts before the shuffle.
    """
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    good_ids = KeySet(labels.filter("quality = 1").select(doc_id), ["doc_id"])
    return good_ids.matching(docs.select("doc_id", "text"))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Count the n-grams in each hash bucket across all documents."""
    # A plain explode would evaluate the hashes twice more for its null and empty checks.
    ngrams = docs.select(explode_outer(ngram_hashes(col("text"))).alias("hashed"))
    counts = dict(ngrams.groupBy(_bucket(col("hashed"), buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _compute_familiarities(counts: Sequence[int], pseudo_count: float) -> list[float]:
    log_counts = [math.log(count + pseudo_count) for count in counts]
    baseline = statistics.fmean(log_counts)
    # Score each trusted n-gram with its own occurrence excluded from the counts.
    leave_one_out = [math.log(max(count - 1, 0) + pseudo_count) for count in counts]
    scale = statistics.fmean(leave_one_out, counts) - baseline
    return [
        (log_count - baseline) / scale if scale > 0 else 0 for log_count in log_counts
    ]


def fit_weights(
    raw: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> Weights:
    """Fit per-bucket log(trusted probability / raw probability) and familiarity weights.

    Every ``text`` in both tables is counted in full. Trusted counts are smoothed by ``pseudo_count``
    per bucket and raw counts proportionally, so a bucket unseen in both has a log ratio of 0.
    If either table has no tokens, all weights are 0.
    """
    count_jobs = (partial(bucket_counts, docs, buckets) for docs in (raw, trusted))
    raw_counts, trusted_counts = run_concurrently(raw.sparkSession, *count_jobs)
    if not (any(raw_counts) and any(trusted_counts)):
        return Weights([0])
    scale = sum(trusted_counts) / sum(raw_counts)
    log_ratios = [
        math.log((trusted_count + pseudo_count) / (raw_count * scale + pseudo_count))
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]
    tables = log_ratios, _compute_familiarities(trusted_counts, pseudo_count)
    return Weights(
        *([round(weight * _WEIGHT_SCALE) for weight in table] for table in tables)
    )


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    buckets: int = BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> Weights:
    """Run `fit_weights` on ``docs``, using `filter_labelled_good` to select the trusted set."""
    return fit_weights(docs, filter_labelled_good(docs, labels), buckets, pseudo_count)


def _mean_weight(hashes: Column, weights: Sequence[int]) -> Column:
    """Return the mean weight of a text's n-grams, or 0 if it has no tokens."""
    # Spark constant-folds this into one array literal; a list would create one expression per weight.
    table = split(lit(",".join(map(str, weights))), ",").cast("array<long>")

    def add_weight(acc: Column, ngram_hash: Column) -> Column:
        return acc + table[_bucket(ngram_hash, len(weights))]

    total = aggregate(hashes, lit(0).cast("long"), add_weight)
    return total / greatest(size(hashes), lit(1)) / _WEIGHT_SCALE


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of windows that occur more than once, in ascending order."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(entries, i - 1).window, get(entries, i + 1).window
            )

        return sort_array(F.filter(entries, is_repeated).start)

    indexed = transform(
        windows, lambda x, i: struct(x.alias("window"), i.alias("start"))
    )
    return _let(sort_array(indexed), find_duplicate_starts)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of its halves. Trailing windows are shorter."""
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = _let(hashes, partial(_pair_hashes, step=step))
        width = width + step
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Window strings are built and compared only if the text has duplicate window hashes.
    """

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    windows = transform(
        F.slice(words, REPEAT_WINDOW, size(words)),
        lambda _, i: array_join(F.slice(words, i + 1, REPEAT_WINDOW), " "),
    )
    count = _let(_repeated_window_starts(windows), count_covered_words)
    return when(_let(_window_hashes(words), _count_duplicates) > 0, count).otherwise(0)


def _compute_metrics(text: Column, weights: Weights, hashes: Column) -> Column:
    def compute_from_words(n_whitespace: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - n_whitespace,
            "n_symbols": size(regexp_extract_all(text, lit(_SYMBOL), 0)),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            *(
                _mean_weight(hashes, table).alias(name)
                for name, table in weights._asdict().items()
            ),
        )

    def compute_from_splits(splits: Column) -> Column:
        return _let(
            array_remove(splits, ""), partial(compute_from_words, size(splits) - 1)
        )

    # Java's \s matches exactly the six ASCII whitespace characters that separate words.
    return _let(split(text, r"\s"), compute_from_splits)


def _with_quality_flags(
    docs: DataFrame, weights: Weights, threshold: float
) -> DataFrame:
    text = or_empty("text")
    # Use a generator so a downstream filter does not recompute the metrics per referenced column.
    metrics = inline_outer(
        array(_let(ngram_hashes(text), partial(_compute_metrics, text, weights)))
    )
    is_familiar = col("familiarity") >= FAMILIARITY_THRESHOLD - F.pow(
        2 * col("n_words"), -0.5
    )
    passes_score = (col("log_ratio") >= threshold) | is_familiar
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        docs.select(struct("*").alias("row"), metrics)
        .withColumn("base_failed", is_too_short | is_repetitive)
        .withColumn("kept", ~col("base_failed") & passes_score)
    )


def assess_quality(
    docs: DataFrame, weights: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Score and flag each row of ``docs`` (``doc_id``, ``text``) using weights from `fit_weights`.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words``, ``base_failed`` (too short or too
    repetitive), ``kept``, ``log_ratio`` and ``familiarity``. A ratio equal to the threshold passes.

    Null or empty text gets 0 for every metric and fails as too short. Rows are scored independently,
    so null ids and duplicate rows pass through, and empty input returns no rows. Other columns are
    ignored. Texts are never truncated, and scoring uses up to about 50x the text size in memory.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = _with_quality_flags(docs, weights, threshold)
    return scored.select(
        "row.doc_id", *count_cols, "base_failed", "kept", *Weights._fields
    )


def filter_by_quality(
    docs: DataFrame, weights: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all original columns unchanged."""
    return _with_quality_flags(docs, weights, threshold).filter("kept").select("row.*")
