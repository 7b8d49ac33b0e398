"""Language identification with support for multilingual documents.

Each language is a multinomial over hashed character n-grams. A document is split into short
segments, each assumed to come from one language, and expectation-maximisation (EM) estimates the
language proportions. Languages are then added in descending order of proportion while each
improves the log-likelihood by more than a penalty, following Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014).

Training shuffles at most one row per task, language and bucket. Prediction does not shuffle.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, struct

from tillpoints.llm.rows import map_batches, map_texts, or_empty

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 17

# Together with the bucket count, this bounds the collected counts and caps the model at 128 MB.
MAX_LANGUAGES = 256

SEGMENT_CHARACTERS = 24

# In nats, added to the Bayesian information criterion (BIC) term log(number of segments) / 2.
PENALTY = 8.0

_SMOOTHING_WEIGHT = 0.01
# Lower bound on a segment's likelihood relative to its best language, so that a single name or
# quotation cannot add a language to the mixture.
_MIN_LIKELIHOOD = 1e-4
_MAX_STEPS, _TOLERANCE = 100, 1e-3
_BLOCK_CHARACTERS = SEGMENT_CHARACTERS * 2048
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Sorted language labels, with one column of bucket log-probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray


class _NgramHasher:
    """Hashes lower-cased character n-grams, collapsing each run of non-letters to one separator."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = code_points * np.strings.isalpha(code_points.view("U1"))

    def blocks(self, text: str) -> Iterator[np.ndarray]:
        """Yield bucket arrays indexed by n-gram order and end position, if the text has letters."""
        codes = self._letters.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        letters = codes[1:][np.logical_or(codes[1:], codes[:-1])]
        padded = np.concatenate(
            [np.zeros(MAX_ORDER - 1, np.uint32), letters]
        ) + np.uint32(1)
        for start in range(0, len(letters), _BLOCK_CHARACTERS):
            block = padded[start : start + _BLOCK_CHARACTERS + MAX_ORDER - 1]
            hashes = np.empty((MAX_ORDER, len(block) - MAX_ORDER + 1), np.uint32)
            prev_hashes = 0
            for lag, row in enumerate(hashes):
                shifted = block[MAX_ORDER - 1 - lag : len(block) - lag]
                prev_hashes = np.multiply(
                    shifted + prev_hashes, _HASH_MULTIPLIER, out=row
                )
            yield hashes >> (32 - BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _NgramHasher()
    counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for block in hasher.blocks(text):
                np.add.at(counts[language], block.ravel(), 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "count": bucket_counts[buckets]}
        )


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` per ``lang``, skipping nulls in either.

    Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    examples = labelled_df.select("lang", "text").dropna()
    if labelled_df.agg(count_distinct("lang")).first()[0] > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    counts = (
        map_batches(examples, _count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", col("bucket").cast("int").alias("bucket"))
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "count")).alias("seen"))
        .toArrow()
        .sort_by("lang")
    )
    probs = np.full(
        (2**BUCKET_BITS, counts.num_rows),
        _SMOOTHING_WEIGHT / 2**BUCKET_BITS,
        np.float32,
    )
    for column, bucket_counts in enumerate(counts["seen"]):
        buckets, frequencies = (
            field.to_numpy() for field in bucket_counts.values.flatten()
        )
        probs[buckets, column] += (
            (1 - _SMOOTHING_WEIGHT) * frequencies / math.fsum(frequencies)
        )
    return LanguageModel(counts["lang"].to_pylist(), np.log(probs, out=probs))


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a segment-by-language matrix and return the proportions and log-likelihood."""
    n_segments, n_languages = likelihoods.shape
    proportions = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_STEPS):
        previous = proportions
        proportions = (
            previous * ((1 / (likelihoods @ previous)) @ likelihoods) / n_segments
        )
        if (proportions - previous).max() < _TOLERANCE:
            break
    return proportions, float(np.log(likelihoods @ proportions).sum())


def select_languages(log_likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """Greedily add languages while the log-likelihood gain exceeds the penalty plus the BIC term.

    Returns the proportions keyed by column index, largest first.
    """
    relative = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    likelihoods = relative + _MIN_LIKELIHOOD
    ranked = np.argsort(-estimate_proportions(likelihoods)[0], kind="stable")
    min_gain = penalty + math.log(len(likelihoods)) / 2
    proportions, score = estimate_proportions(likelihoods[:, ranked[:1]])
    for size in range(2, len(ranked) + 1):
        new_proportions, new_score = estimate_proportions(likelihoods[:, ranked[:size]])
        if new_score - score <= min_gain:
            break
        proportions, score = new_proportions, new_score
    return dict(
        sorted(zip(ranked.tolist(), proportions.tolist()), key=lambda item: -item[1])
    )


def _identify_language(
    text: str, hasher: _NgramHasher, model: LanguageModel, penalty: float
) -> tuple:
    block_scores = [
        np.add.reduceat(
            model.log_probabilities.take(block, axis=0).sum(axis=0),
            np.arange(0, block.shape[1], SEGMENT_CHARACTERS),
        )
        for block in hasher.blocks(text)
    ]
    if not block_scores or not model.languages:
        return UNDETERMINED, 0.0, []
    # Normalise, since each character was counted once per n-gram order.
    log_likelihoods = np.concatenate(block_scores, dtype=np.float64) / MAX_ORDER
    mixture = select_languages(log_likelihoods, penalty)
    primary, *others = mixture
    totals = log_likelihoods.sum(axis=0)
    confidence = math.exp(
        totals[primary] - np.logaddexp.reduce(np.delete(totals, others))
    )
    language_shares = [
        (model.languages[column], share) for column, share in mixture.items()
    ]
    return (
        model.languages[primary],
        min(mixture[primary] * confidence, 1.0),
        language_shares,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Classify each ``text`` and return ``doc_id``, ``lang_pred``, ``score`` and ``mixture``.

    ``mixture`` lists the selected languages and their proportions, largest first, with ties broken
    by name. ``score`` is the primary language's proportion times its probability relative to the
    unselected languages. The result is `UNDETERMINED` with score 0 if the text is null or has no
    letters, or if the model is empty. Null ids and duplicate rows are preserved, empty input gives
    empty output, and other columns are ignored. Texts are never truncated and need about 20x their
    size in memory, plus 1x per language in the model.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_predictor() -> Callable[[str], tuple]:
        hasher = _NgramHasher()
        local_model = LanguageModel(*broadcast_model.value)
        return lambda text: _identify_language(text, hasher, local_model, penalty)

    schema = "lang_pred string, score double, mixture array<struct<lang string, share double>>"
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    return map_texts(texts, ["text"], make_predictor, schema)
