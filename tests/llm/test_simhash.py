"""Test SimHash fingerprints and connected components against brute force, and mask coverage."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.building import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_text,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import queries, simhash
from tillpoints.session import create_literal_df


def assert_covers(masks: list[int], positions: list[int], radius: int):
    bit_combinations = np.array(list(combinations(positions, radius)), np.int64)
    differences = np.bitwise_or.reduce(1 << bit_combinations, axis=1)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_differences_within_hamming_radius(radius):
    assert_covers(simhash.covering_masks(radius), list(range(64)), radius)


def test_refined_masks_cover_bucket_and_leave_few_bits_unmasked():
    for mask in simhash.covering_masks(4):
        refined_masks = simhash.covering_masks(4, mask)
        assert_covers(
            refined_masks, [bit for bit in range(64) if not mask >> bit & 1], 4
        )
        assert (mask % 2**64).bit_count() >= 32
        assert (
            min((refined_mask % 2**64).bit_count() for refined_mask in refined_masks)
            >= 48
        )


def test_splitting_hot_buckets_preserves_near_duplicate_pairs(spark):
    rng = Random(0)
    fingerprints = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(1200)
    }
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    unsplit_buckets, split_buckets = (
        [
            row.members
            for row in simhash.buckets(fingerprints_df, crowded=limit).collect()
        ]
        for limit in (10**6, 64)
    )
    assert 3 * max(map(len, split_buckets)) < max(map(len, unsplit_buckets))
    candidate_pairs = {
        pair for members in split_buckets for pair in combinations(sorted(members), 2)
    }
    expected_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 4
    }
    assert expected_pairs and expected_pairs <= candidate_pairs


def make_edit_chains() -> list[str]:
    """Generate chains of single-word edits whose first and last texts differ substantially."""
    rng, texts = Random(0), []
    for chain_id in range(4):
        words = generate_text(chain_id, 250).split()
        for _ in range(40):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def expected_groups(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.connected_components(fingerprints)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    )


@pytest.mark.parametrize("crowded", [simhash.HOT_BUCKET_SIZE, 3])
def test_components_match_brute_force(spark, configure, crowded):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    short_texts = [
        None,
        "",
        " ",
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        "a b c d",
        "a b c d e",
        "a b",
    ]
    texts = dict(enumerate(make_edit_chains() + short_texts))
    expected = expected_groups(texts)
    assert 10 < len({row[2] for row in expected}) < 80
    groups = simhash.near_copy_groups(
        build_documents(spark, texts.items()), crowded=crowded
    )
    assert to_sorted_tuples(groups) == expected


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(build_documents(spark, EDGE_CASE_ROWS))
    groups = simhash.near_copy_groups(docs)
    own_component_rows = [(4, 4), (5, 5), (6, 6), (7, 7), (7, 7), (7, 7)]
    null_id_rows = [(None, -11), (None, None), (None, None)]
    expected = [(-11, -11), (1, 1), (2, 1), (3, 1), *own_component_rows, *null_id_rows]
    assert to_sorted_tuples(groups, "doc_id", "component_id") == expected

    deduplicated_df = simhash.drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        -11,
        1,
        4,
        5,
        6,
        7,
        7,
        None,
    ]
    for transform in (simhash.near_copy_groups, simhash.drop_near_copies):
        assert transform(build_documents(spark, [])).count() == 0


def test_fingerprint_counts_every_shingle_of_very_long_text():
    text = "a " * 66_000 + "b " * 66_010
    assert simhash.fingerprint(text.encode()) % 2**64 == brute_force.simhash("b b b b")


def test_sample_corpus_groups_match_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = {
        doc_id: doc["text"]
        for doc_id, doc in read_rows_by_id(folder, "documents").items()
    }
    assert to_sorted_tuples(queries.near_duplicates(spark, folder)) == expected_groups(
        texts
    )
