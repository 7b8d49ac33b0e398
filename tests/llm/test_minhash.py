"""Tests for MinHash grouping against an all-pairs reference, on synthetic texts and signatures."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.building import to_sorted_tuples
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_text,
    with_conflicting_columns,
)
from tillpoints.check_sql import build_statement
from tillpoints.llm import linking, minhash, queries
from tillpoints.session import create_literal_df

BIGRAM_SCHEME = minhash.MinHashConfig(shingle_words=2)
SMALL_BLOCK_SCHEME = replace(
    BIGRAM_SCHEME, crowded=4, block_signatures=8, block_shingles=600
)


def numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_index_key(spark, errors):
    scheme = minhash.MinHashConfig(chunks=3, chunk_symbols=4, chunk_errors=errors)
    rng = Random(errors)
    original = rng.randbytes(scheme.symbols)
    error_patterns = list(combinations(range(scheme.symbols), scheme.radius))
    evenly_spread_errors = [i for i in range(scheme.symbols) if i % 4 <= errors]

    def mutate_signature(positions) -> bytes:
        noise = (rng.randint(1, 255) * (i in positions) for i in range(scheme.symbols))
        return bytes(byte ^ mask for byte, mask in zip(original, noise))

    rows = list(
        enumerate(map(mutate_signature, [(), *error_patterns, evenly_spread_errors]))
    )
    keys = defaultdict(set)
    signatures = create_literal_df(spark, rows, "node long, payload binary")
    for key, node in minhash.index_entries(signatures, scheme).collect():
        keys[node].add(key)
    assert [node for node, _ in rows if not keys[node] & keys[0]] == [len(rows) - 1]


def test_signature_distance_estimates_jaccard_distance():
    distances = []
    for seed in range(400):
        left, right = (
            numbered_words(start, start + 91, f"s{seed}w").encode() for start in (0, 10)
        )
        signatures = [
            BIGRAM_SCHEME.signature(BIGRAM_SCHEME.shingles(text))
            for text in (left, right)
        ]
        distances.append(sum(a != b for a, b in zip(*signatures)))
    assert np.mean(distances) == pytest.approx(0.2 * BIGRAM_SCHEME.symbols, rel=0.03)
    assert np.var(distances) == pytest.approx(0.16 * BIGRAM_SCHEME.symbols, rel=0.25)
    assert (
        max(distances) < BIGRAM_SCHEME.reach and BIGRAM_SCHEME.miss_probability < 2.5e-9
    )


@pytest.mark.parametrize(
    "scheme", [BIGRAM_SCHEME, SMALL_BLOCK_SCHEME, minhash.MinHashConfig()]
)
def test_groups_match_all_pairs_reference(spark, scheme):
    texts = [generate_text(seed) for seed in range(20)] + [
        generate_text(0).upper(),
        generate_text(1).replace(" ", "\t\n"),
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 200, 8)]
    texts += [
        apply_random_edits(generate_text(50, 100), seed % 7, seed)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(60, 80)} {generate_text(seed, 5 + seed % 20)}"
        for seed in range(100, 160)
    ]
    groups_df = minhash.find_similar_groups(
        build_documents(spark, enumerate(texts)), scheme
    )
    expected = brute_force.near_duplicate_groups(
        dict(enumerate(texts)), scheme.shingle_words
    )
    assert to_sorted_tuples(groups_df) == expected
    sizes = Counter(row[2] for row in expected).values()
    assert max(sizes) > 20 and list(sizes).count(1) > 20


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        numbered_words(0, 101),
        numbered_words(0, 81),
        numbered_words(0, 101, "v"),
        numbered_words(0, 80, "v"),
    ]
    groups_df = minhash.find_similar_groups(
        build_documents(spark, enumerate(texts)), BIGRAM_SCHEME
    )
    assert to_sorted_tuples(groups_df.drop("kept")) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 100, 2),
        (3, 79, 3),
    ]


def test_many_near_duplicates_need_no_large_tiles_or_second_pass(spark, monkeypatch):
    tile_sizes_per_call = []
    original_links = linking._links

    def links_spy(assignments_df, *args):
        tile_sizes_per_call.append(
            Counter(row.tile for row in assignments_df.collect())
        )
        return original_links(assignments_df, *args)

    monkeypatch.setattr(linking, "_links", links_spy)
    texts = [f"{generate_text(1, 200)} n{i}" for i in range(3000)] + [
        generate_text(2)
    ] * 3000
    scheme = replace(BIGRAM_SCHEME, block_signatures=100, block_shingles=20_000)
    groups_df = minhash.find_similar_groups(
        build_documents(spark, enumerate(texts), 8), scheme
    )
    assert Counter(to_sorted_tuples(groups_df, "component_id")) == {
        (0,): 3000,
        (3000,): 3000,
    }
    assert len(tile_sizes_per_call) == 2
    assert all(
        max(sizes.values()) < 200 and sizes.total() < 4 * 3000
        for sizes in tile_sizes_per_call
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        build_documents(
            spark, [*EDGE_CASE_ROWS, (12, "ONE ", "en", "a"), (13, "", "en", "a")]
        )
    )
    components = [
        (-11, -11),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        *[(7, 7)] * 3,
        (12, 4),
    ]
    components += [(13, 13), (None, -11), (None, None), (None, None)]
    groups_df = minhash.find_similar_groups(docs, BIGRAM_SCHEME)
    assert to_sorted_tuples(groups_df, "doc_id", "component_id", "kept") == [
        (a, b, a == b) for a, b in components
    ]
    assert to_sorted_tuples(
        groups_df.filter("doc_id BETWEEN 1 AND 4"), "n_shingles"
    ) == [(0,), (0,), (0,), (1,)]

    deduplicated_df = minhash.drop_near_duplicates(docs, BIGRAM_SCHEME)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [
        -11,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        13,
        None,
    ]


def test_handles_empty_input(spark):
    assert minhash.find_similar_groups(build_documents(spark, [])).count() == 0
    assert minhash.drop_near_duplicates(build_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 0}, {"percent": 0}, {"chunk_errors": 7}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        minhash.MinHashConfig(**wrong)


def test_query_matches_reference_sql(spark, sample):
    result_df = queries.similar_documents(spark, sample)
    assert_matches_sql(result_df, build_statement("similar_documents"), sample)
