"""Test quality rules against brute-force counts and the likelihood ratio on held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.building import to_sorted_tuples
from tests.event_log import recorded
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_spam_variants,
    generate_text,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import quality, queries
from tillpoints.llm.rows import read_table
from tillpoints.session import create_literal_df

ZERO_WEIGHTS = quality.Weights([0] * 16)


def numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_quality_counts_match_brute_force(spark):
    rng, window = Random(0), numbered_words(9)
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        numbered_words(count) for count in (7, 8, 19, 20)
    ]
    texts += ["a " * 8, "a " * 9, "x\n\nx\n \n \nx \nx\r\nx", "#*$%&|<>!"]
    # Boundary case: 18 repeated words are exactly 30% of 60.
    texts += [
        f"{window} {numbered_words(filler_count, 'o')} {window}"
        for filler_count in (41, 42)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=60)) for _ in range(60)]
    for row in quality.assess_quality(
        build_documents(spark, enumerate(texts)), ZERO_WEIGHTS
    ).collect():
        expected = brute_force.quality_counts(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (not row.base_failed)


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    # Twenty distinct texts, half of them trusted, plus a large cluster of synthetic near-duplicates.
    texts = [generate_text(n, language="en" if n % 2 else "de") for n in range(20)]
    texts += [f"{generate_text(99, 59)} v{n}" for n in range(3000)]
    raw_df = build_documents(spark, enumerate(texts))
    trusted_df = raw_df.where("doc_id % 2 = 1 AND doc_id < 20")
    weights = quality.fit_weights(raw_df, trusted_df, buckets=512, pseudo_count=2)
    ngram_buckets = [
        [ngram_hash % 512 for ngram_hash in brute_force.ngram_hashes(text)]
        for text in texts
    ]
    assert set(map(len, ngram_buckets)) == {2 * 60}

    raw_counts, trusted_counts = (
        Counter(chain(*subset)) for subset in (ngram_buckets, ngram_buckets[1:20:2])
    )
    assert quality.bucket_counts(raw_df, 512) == [
        raw_counts[bucket] for bucket in range(512)
    ]
    raw_prior = 2 * raw_counts.total() / trusted_counts.total()
    log_ratios = [
        math.log((trusted_counts[bucket] + 2) / (trusted_counts.total() + 2 * 512))
        - math.log(
            (raw_counts[bucket] + raw_prior) / (raw_counts.total() + raw_prior * 512)
        )
        for bucket in range(512)
    ]
    for row in quality.assess_quality(raw_df, weights).collect():
        doc_log_ratios = [log_ratios[bucket] for bucket in ngram_buckets[row.doc_id]]
        assert row.log_ratio == pytest.approx(
            sum(doc_log_ratios) / len(doc_log_ratios), abs=5e-4
        )


def test_score_threshold_is_inclusive(spark):
    # With 100 n-grams, the familiarity threshold has a tolerance of 0.1.
    docs = build_documents(spark, [(1, generate_text(1, 50))])
    cases = {(-500, 0): True, (-501, 0): False, (-501, 566): False, (-501, 567): True}
    for (ratio, familiarity), expected_kept in cases.items():
        assert (
            quality.assess_quality(docs, quality.Weights([ratio], [familiarity]))
            .first()
            .kept
            == expected_kept
        )


def test_predictions_match_held_out_labels(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels = read_table(spark, sample, "labels")
    weights = quality.fit_weights(
        docs, quality.filter_labelled_good(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out_df = quality.assess_quality(docs, weights).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        to_sorted_tuples(held_out_df.where(~col("base_failed")), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 10
    )


def test_retains_clean_text_with_many_unlabelled_duplicates(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels = read_table(spark, sample, "labels")
    trusted_df = quality.filter_labelled_good(docs, labels).where(
        "length(text) BETWEEN 1500 AND 2500"
    )
    (_, text_to_copy), *_, (_, text_to_edit) = to_sorted_tuples(trusted_df)
    remaining_df = docs.where(~col("text").isin(text_to_copy, text_to_edit))

    def make_near_duplicate(seed: int) -> str:
        rng, words = Random(seed), text_to_edit.split(" ")
        for index in rng.sample(range(len(words)), 3):
            words[index] = rng.choice(words)
        return " ".join(words)

    texts = [text_to_copy] * 1000 + [make_near_duplicate(seed) for seed in range(1000)]
    injected_df = build_documents(spark, enumerate(texts))
    raw_df = remaining_df.select("text").union(injected_df.select("text"))
    weights = quality.fit_weights(
        raw_df, quality.filter_labelled_good(remaining_df, labels)
    )
    assert quality.filter_by_quality(injected_df, weights).count() == len(texts)


def get_retained_indices(spark, sample, texts: list[str]) -> set[int]:
    """Return the indices of texts that pass the filter when added unlabelled to the sample corpus."""
    docs = read_table(spark, sample, "documents")
    labels = read_table(spark, sample, "labels")
    injected_df = build_documents(spark, enumerate(texts))
    raw_df = docs.select("text").union(injected_df.select("text"))
    weights = quality.fit_weights(raw_df, quality.filter_labelled_good(docs, labels))
    return {
        row.doc_id for row in quality.filter_by_quality(injected_df, weights).collect()
    }


@pytest.fixture(scope="module")
def clean_words(spark, sample) -> list[str]:
    docs = read_table(spark, sample, "documents")
    labels = read_table(spark, sample, "labels")
    clean_df = quality.filter_by_quality(
        quality.filter_labelled_good(docs, labels), ZERO_WEIGHTS
    )
    word_lists = (re.findall(r"\w+", text) for _, text in to_sorted_tuples(clean_df))
    return next(words for words in word_lists if len(words) >= 400)


@pytest.mark.parametrize("length", [24, 400])
def test_retains_near_duplicates_without_punctuation(
    spark, sample, clean_words, length
):
    # Synthetic variants, each with one word replaced.
    def make_near_duplicate(seed: int) -> str:
        words = clean_words[:length]
        words[seed % length] = Random(seed).choice(clean_words)
        return " ".join(words)

    assert (
        len(
            get_retained_indices(
                spark, sample, [make_near_duplicate(seed) for seed in range(1000)]
            )
        )
        == 1000
    )


@pytest.mark.parametrize("own, shared", [(200, 10), (80, 120)])
def test_rejects_spam_with_shared_clean_footer(spark, sample, clean_words, own, shared):
    # Synthetic spam: distinct texts from one small vocabulary, with the same clean last line.
    vocabulary = numbered_words(100, "spam").split()
    footer = " ".join(clean_words[:shared])
    bodies = (" ".join(Random(seed).choices(vocabulary, k=own)) for seed in range(500))
    assert not get_retained_indices(
        spark, sample, [f"{body}\n{footer}" for body in bodies]
    )


def test_rejects_bulk_near_duplicate_gibberish(spark, sample):
    assert not get_retained_indices(spark, sample, generate_spam_variants(3000))


def test_shuffles_few_untrusted_texts_with_broadcast_disabled(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs, labels = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    trusted_df = quality.filter_labelled_good(docs, labels)
    with recorded(spark) as metrics:
        trusted_count = len(trusted_df.collect())
    (scan,) = metrics.scans(docs.count())
    assert trusted_count <= scan.rows_shuffled < trusted_count + 0.02 * docs.count()


def test_query_assesses_every_document_without_python_udfs(spark, sample):
    verdicts = queries.quality_verdicts(spark, sample)
    docs = read_rows_by_id(sample, "documents")
    assert not re.search(
        "Python|Pandas|Arrow", verdicts._jdf.queryExecution().toString()
    )
    for row in verdicts.collect():
        expected = brute_force.quality_counts(docs.pop(row.doc_id)["text"])
        assert {name: row[name] for name in expected} == expected
    assert not docs


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(build_documents(spark, EDGE_CASE_ROWS))
    rows = [(7, 1), (7, 1), (7, 0), (None, 1), (4, None), (99, 1)]
    labels = create_literal_df(spark, rows, "doc_id int, quality int")
    trusted_df = quality.filter_labelled_good(docs, labels)
    assert to_sorted_tuples(trusted_df, "doc_id") == [(7,)] * 3
    weights = quality.fit_to_labels(docs, labels)
    assert weights == quality.fit_weights(docs, trusted_df) and any(weights.log_ratio)
    retained_df = quality.filter_by_quality(docs, weights)
    assert to_sorted_tuples(retained_df) == to_sorted_tuples(
        docs.where("doc_id IS NULL OR doc_id NOT BETWEEN 1 AND 5")
    )


def test_only_base_rules_apply_without_trusted_text(spark):
    empty_df = build_documents(spark, [])
    assert not any(
        quality.fit_weights(
            build_documents(spark, [(1, generate_text(1))]), empty_df
        ).log_ratio
    )
    assert (
        quality.assess_quality(
            empty_df, quality.fit_weights(empty_df, empty_df)
        ).count()
        == 0
    )
