"""Tests for source mix targets (checked with exact fractions) and systematic sampling guarantees."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce

import pytest
import xxhash

from tests.building import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_text,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import queries
from tillpoints.llm.mixing import MixConfig, mix, plan_mix

# The small sources hit their epoch caps one after another.
DOCS_BY_SOURCE = {"B": 2, "a": 11, "b": 150, "é": 40, "￿": 30, "😀": 60, None: 25}
SKEWED_DOCS = [
    (1000 * i + n, generate_text(n, 5 + n % 23), "en", source)
    for i, (source, count) in enumerate(DOCS_BY_SOURCE.items())
    for n in range(count)
]


def assert_valid_mix(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in brute_force.mix_targets(sizes).items():
        rows, expected_copies = by_source[source], target / (sizes[source] or 1)
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row.copies in (
                math.floor(expected_copies),
                math.ceil(expected_copies),
            )
            assert row.taken == row.copies * row.size <= 3 * row.size
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_plan_redistributes_excess_from_capped_sources_and_is_deterministic(
    spark, configure
):
    first_plan = plan_mix(build_documents(spark, SKEWED_DOCS)).collect()
    assert_valid_mix(first_plan)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(
        plan_mix(build_documents(spark, SKEWED_DOCS[::-1], 5)).collect()
    ) == sorted(first_plan)


def test_sampling_offsets_are_unbiased(spark):
    docs = build_documents(spark, [(n, "word", "en", f"s{n}") for n in range(1000)])
    configs = (MixConfig([1], share=0.3, seed=seed) for seed in (0, 1))
    draws = [
        to_sorted_tuples(plan_mix(docs, config), "doc_id", "copies")
        for config in configs
    ]
    assert all(250 < sum(copies for _, copies in draw) < 350 for draw in draws)
    assert draws[0] != draws[1]


def test_applies_weights_by_source_name(spark):
    rows = [
        (n, "two words", "en", source) for n, source in enumerate(["a", "b", None] * 4)
    ]
    mixed_df = mix(
        build_documents(spark, rows), MixConfig({"a": 2, None: 1, "absent": 9})
    )
    assert Counter(to_sorted_tuples(mixed_df, "source")) == {("a",): 8, (None,): 4}
    capped_df = mix(
        build_documents(spark, rows), MixConfig([1], share=50, max_epochs=2)
    )
    assert capped_df.count() == 24


@pytest.mark.parametrize(
    "faulty", [{"weights": []}, {"weights": [-1]}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(faulty):
    with pytest.raises(ValueError):
        MixConfig(**faulty)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_mix_matches_plan_for_edge_case_rows(spark, rows):
    docs = with_conflicting_columns(build_documents(spark, rows))
    plan = plan_mix(docs).collect()
    mixed_df = mix(docs)
    assert len(plan) == len(rows) and mixed_df.dtypes == docs.dtypes
    assert_valid_mix(plan)
    planned = Counter(
        (r.doc_id, r.source, r.size) for r in plan for _ in range(r.copies)
    )
    emitted = (
        (r.doc_id, r.source, len(brute_force.words(r.text))) for r in mixed_df.collect()
    )
    assert Counter(emitted) == planned


def test_sample_corpus_produces_valid_mix(spark, sample):
    plan = queries.source_mix(spark, sample).collect()
    docs = read_rows_by_id(sample, "documents")
    sizes = {
        doc_id: len(brute_force.words(doc["text"])) for doc_id, doc in docs.items()
    }
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(sizes.items())
    assert_valid_mix(plan)


def test_sampling_matches_cumulative_sum_reference(spark):
    def spark_xxhash64(*values: bytes) -> int:
        state = reduce(
            lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
        )
        return state - 2**64 * (state >= 2**63)

    by_source, expected = defaultdict(list), {}
    for doc_id, text, _, source in SKEWED_DOCS:
        source_parts = [source.encode()] if source else []
        tie_break = spark_xxhash64(
            doc_id.to_bytes(8, "little"), *source_parts, text.encode()
        )
        by_source[source].append((len(text.split()), tie_break, doc_id))
    sizes = {
        source: sum(size for size, *_ in docs) for source, docs in by_source.items()
    }
    for source, target in brute_force.mix_targets(sizes).items():
        offset = (
            Fraction(
                spark_xxhash64(bytes(4), *([source.encode()] if source else [])), 10**12
            )
            % 1
        )
        ids = [doc_id for *_, doc_id in sorted(by_source[source])]
        sampling_rates = [Fraction(target, sizes[source])] * len(ids)
        expected |= dict(
            zip(ids, brute_force.systematic_copies(sampling_rates, offset))
        )
    assert (
        dict(
            to_sorted_tuples(
                plan_mix(build_documents(spark, SKEWED_DOCS)), "doc_id", "copies"
            )
        )
        == expected
    )
