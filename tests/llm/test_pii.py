"""Tests for PII seed matching against reference rules, and bootstrapping on synthetic identifiers."""

from __future__ import annotations

import hashlib
import time
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.building import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_text,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import identifiers, pii, queries
from tillpoints.llm.pii import BootstrapConfig, find_personal_data, redact
from tillpoints.session import create_literal_df

FRAGMENTS = [
    *"@.+- ()_aé\n",
    "1",
    "25",
    "256",
    "007",
    "x.y",
    "1.2.3.4",
    "4111 1111 1111 1111",
]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "+1 (555) 010-0199"]), max_size=25).map(
        "".join
    )
)
def test_seed_mentions_match_reference(text):
    assert identifiers.find_seed_mentions(text) == brute_force.seed_spans(text)


@pytest.mark.parametrize(
    "unit", [*"a1(", "1.", "a@", "+1", "1 ", "a-", "a:", "1-x", " (at) "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    list(identifiers.find_mentions(unit * 100_000 + " @ 1"))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("unit", ["+", "+---", "+ "])
def test_scans_long_separator_line_in_linear_time(unit):
    separator = unit * 200_000 + "|"
    start_time = time.process_time()
    mentions = identifiers.find_seed_mentions(separator + "+1 555 010 0199")
    assert mentions == [(len(separator), len(separator) + 15, "phone")]
    assert time.process_time() - start_time < 5


def make_texts_with_pii_cues() -> list[str]:
    sentences = [f"call me on +1 555 010 {number:04d} please" for number in range(12)]
    sentences += [f"write to ann{number}@example.com" for number in range(6)]
    # The first cue discovers these numbers, which then provide support for the second cue.
    sentences += [f"call me on 555-020{number} please" for number in range(8)]
    sentences += [f"desk line:555-020{number}" for number in range(8)]
    sentences += ["desk line:555-0999", "write to bob [at] example [dot] org"]
    # Low-precision cue: it precedes several IP addresses, but far more often ordinary words.
    sentences += [f"the 192.0.2.{number}" + " the end" * 9 for number in range(8)]
    sentences += ["the 20240131", *(f"order 7700{number:04d}" for number in range(8))]
    return [
        f"{generate_text(i, 9)}. {text}. {generate_text(-i - 99, 9)}"
        for i, text in enumerate(sentences)
    ]


def collect_discovered_pii(
    spark, texts, config=BootstrapConfig()
) -> set[tuple[str, str]]:
    results = find_personal_data(
        build_documents(spark, enumerate(texts)), config
    ).collect()
    for row in results:
        seeds = [
            (span.start, span.end, span.kind) for span in row.spans if span.is_seed
        ]
        assert seeds == brute_force.seed_spans(texts[row.doc_id])
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in results
        for span in row.spans
        if not span.is_seed
    }


FIRST_ITERATION_PII = {("phone", f"555-020{number}") for number in range(8)}
FIRST_ITERATION_PII.add(("email", "bob [at] example [dot] org"))


@pytest.mark.parametrize(
    "rules", [BootstrapConfig(), BootstrapConfig(cue_filter_bits=64)]
)
def test_patterns_discover_identifiers_missed_by_seed_rules(spark, rules):
    assert collect_discovered_pii(
        spark, make_texts_with_pii_cues(), rules
    ) == FIRST_ITERATION_PII | {("phone", "555-0999")}


def test_pattern_without_seeds_requires_second_iteration(spark):
    assert (
        collect_discovered_pii(
            spark, make_texts_with_pii_cues(), BootstrapConfig(iterations=1)
        )
        == FIRST_ITERATION_PII
    )


def test_bootstrap_iterates_until_convergence(spark):
    # Synthetic numbers. Each cue precedes two consecutive generations, so each needs one iteration.
    generations = [[f"+1 555 010 {number:04d}" for number in range(128)]]
    for iteration, size in enumerate([64, 32, 16, 8, 1], 1):
        generations.append([f"555-{iteration}{number:03d}" for number in range(size)])
    cues = zip(["call", "ring", "dial", "fax", "page"], generations, generations[1:])
    texts = [f"{cue} {number}" for cue, known, new in cues for number in known + new]
    expected = {("phone", number) for numbers in generations[1:] for number in numbers}
    assert collect_discovered_pii(spark, texts) == expected


def test_duplicate_texts_do_not_increase_pattern_support(spark):
    assert not collect_discovered_pii(
        spark, ["ring +1 555 010 0001"] * 30 + ["ring 555-0200"]
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *[(None, "😀 a@example.com 192.0.2.1@example.com")] * 2]
    results = find_personal_data(
        with_conflicting_columns(build_documents(spark, rows))
    ).collect()
    assert len(results) == len(rows)
    spans = [
        [(s.kind, s.start, s.end) for s in row.spans] for row in results if row.spans
    ]
    assert spans == [[("email", 2, 15), ("email", 16, 37), ("ip", 16, 25)]] * 2
    assert find_personal_data(build_documents(spark, [])).count() == 0


def test_redaction_replaces_overlapping_spans(spark):
    docs = build_documents(
        spark, enumerate(["😀 192.0.2.1@example.com or 192.0.2.7.", "clean", None])
    )
    annotated_df = docs.join(find_personal_data(docs), "doc_id")
    redacted_df = annotated_df.select(redact(col("text"), col("spans")))
    assert to_sorted_tuples(redacted_df) == [
        ("clean",),
        ("😀 <EMAIL><IP> or <IP>.",),
        (None,),
    ]


def test_redacts_every_email_in_long_document(spark):
    docs = build_documents(spark, [(1, "é a@example.com " * 40_000)])
    annotated_df = docs.join(find_personal_data(docs), "doc_id")
    assert (
        annotated_df.select(redact(col("text"), col("spans"))).first()[0]
        == "é <EMAIL> " * 40_000
    )


def test_sample_corpus_yields_only_seed_matches(spark, sample):
    docs = read_rows_by_id(sample, "documents")
    results = queries.personal_data(spark, sample).collect()
    assert sorted(row.doc_id for row in results) == sorted(docs)
    for row in results:
        spans = brute_force.seed_spans(docs[row.doc_id]["text"])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == row.spans.count(kind) for kind in identifiers.PII_KINDS
        )


def collect_known_instances(
    spark, edges: set[tuple[int, int]], seeds: dict[int, int]
) -> dict:
    rows = [
        (*edge, seeds.get(edge[1]), Decimal(1) if edge[1] in seeds else None)
        for edge in edges
    ]
    schema = "pattern long, instance long, kind int, confidence decimal(7, 6)"
    labels_df = pii._propagate_labels(
        create_literal_df(spark, rows, schema), BootstrapConfig()
    )
    return {
        instance: tuple(scored_label) for instance, scored_label in labels_df.collect()
    }


def test_label_propagation_matches_python_reference(spark):
    rng, patterns = Random(0), range(0, 120, 2)
    edges = {
        (pattern, instance)
        for pattern in patterns
        for instance in rng.sample(range(pattern, pattern + 16), 12)
    }
    seeds = {instance: instance // 60 for _, instance in edges if instance % 60 < 14}
    expected = brute_force.bootstrap_instances(edges, seeds)
    assert collect_known_instances(spark, edges, seeds) == expected
    assert len(seeds) + 20 < len(expected) < len({instance for _, instance in edges})


def test_confidence_tie_break_prefers_highest_kind_index(spark):
    seeds = {instance: instance // 4 for instance in range(12)}
    edges = {
        (kind, instance) for seed, kind in seeds.items() for instance in (seed, 99)
    }
    assert collect_known_instances(spark, edges, seeds)[99] == (Decimal("0.761905"), 2)
