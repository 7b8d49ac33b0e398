"""Test spelling variant groups against an all-pairs comparison. All test words are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.building import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents, with_conflicting_columns
from tillpoints.llm import spelling
from tillpoints.session import create_literal_df


def collect_variant_groups(spark, counts) -> list[tuple]:
    vocabulary_df = create_literal_df(spark, counts, "word string, n long").repartition(
        3
    )
    return to_sorted_tuples(
        spelling.group_variants(with_conflicting_columns(vocabulary_df))
    )


def test_groups_match_brute_force(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    # A small alphabet produces many doubled letters, and few distinct counts produce many ties.
    words = {"".join(rng.choices("abé😀", k=rng.randint(0, 6))) for _ in range(900)}
    counts = {word: 3 * 2 ** int(rng.expovariate(0.5)) for word in sorted(words)}
    expected = brute_force.spelling_groups(counts)
    assert collect_variant_groups(spark, counts.items()) == expected
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)


def test_resolves_variant_chain_with_frequency_tie(spark):
    counts = {
        "colour": 40,
        "color": 20,
        "colr": 10,
        "colour ": 21,
        "dolor": 3,
        "molor": 20,
    }
    assert collect_variant_groups(spark, counts.items()) == [
        ("color", "colour", "colour", 20, 4, 40),
        ("colour", None, "colour", 40, 2, None),
        ("colour ", None, "colour ", 21, 1, None),
        ("colr", "color", "colour", 10, 1, 20),
        ("dolor", "color", "colour", 3, 2, 20),
        ("molor", None, "molor", 20, 2, None),
    ]


def test_finds_neighbours_for_words_of_any_length(spark):
    rng, counts = Random(1), {}
    for length in (47, 48, 49, 50, 51, 30_000):
        word = "".join(rng.choices("aé", k=length))
        counts[word] = 100
        for index in (0, length // 2, length - 1):
            prefix, suffix = word[:index], word[index + 1 :]
            counts |= dict.fromkeys(
                [prefix + suffix, prefix + "x" + suffix, prefix + "xy" + suffix], 5
            )
    assert collect_variant_groups(spark, counts.items()) == brute_force.spelling_groups(
        counts
    )
    assert sum(map(len, spelling.stems("a" * 30_000, 1))) < 40 * 30_000


def test_vocabulary_lowercases_ascii_only_and_counts_every_occurrence(spark):
    rows = [
        (1, "ÉLÉphant Hello,HELLO2hello four İSTANBUL"),
        *[(None, "ÉlÉphant four")] * 2,
    ]
    words_df = spelling.extract_words(
        with_conflicting_columns(build_documents(spark, rows))
    )
    assert to_sorted_tuples(spelling.build_vocabulary(words_df)) == [
        ("hello", 3),
        ("ÉlÉphant", 3),
    ]
    assert ("stanbul", 1) in to_sorted_tuples(
        spelling.build_vocabulary(words_df, min_count=1)
    )


def test_handles_edge_case_rows(spark):
    vocabulary_df = spelling.build_vocabulary(
        spelling.extract_words(build_documents(spark, EDGE_CASE_ROWS))
    )
    expected = brute_force.spelling_groups(dict(to_sorted_tuples(vocabulary_df)))
    assert to_sorted_tuples(spelling.group_variants(vocabulary_df)) == expected
    assert collect_variant_groups(
        spark, [(None, 9), ("ab", 2), ("ab", 2), ("b", 2), ("zz", None)]
    ) == [
        ("ab", None, "ab", 4, 1, None),
        ("b", "ab", "ab", 2, 1, 4),
        ("zz", None, "zz", 0, 0, None),
    ]


def test_handles_empty_table_and_rejects_invalid_dominance(spark):
    vocabulary_df = spelling.build_vocabulary(
        spelling.extract_words(build_documents(spark, []))
    )
    assert spelling.group_variants(vocabulary_df).count() == 0
    with pytest.raises(ValueError, match="more common"):
        spelling.group_variants(vocabulary_df, dominance=1)
