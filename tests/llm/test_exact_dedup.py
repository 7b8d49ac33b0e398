"""Tests for Golomb coding, fingerprint exchange, and duplicate groups against the reference SQL."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from tests.building import to_sorted_tuples
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    with_conflicting_columns,
    write_tables,
)
from tillpoints.check_sql import build_statement
from tillpoints.llm import exact_dedup, golomb, queries
from tillpoints.llm.anchoring import AnchoredTable
from tillpoints.llm.exact_dedup import copy_groups, drop_copies

NEAR_DUPLICATE_ROWS = list(
    enumerate(["a", "a ", "A", "é", "é", "a", "a\x00"], start=20)
)


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 9)).map(sorted))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.6


def test_hot_key_sends_two_fingerprints_per_partition_with_few_false_positives(spark):
    docs = build_documents(
        spark, [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(6000)], 4
    )
    anchored_table = AnchoredTable(docs, shiftrightunsigned(xxhash64("text"), 4))
    encoded_rows = (
        exact_dedup.build_outboxes(anchored_table, range_size=2**57)
        .select("code")
        .collect()
    )
    assert (
        sum(len(golomb.decode(encoded)) for (encoded,) in encoded_rows) == 4000 + 2 * 4
    )
    candidates = set(
        to_sorted_tuples(
            exact_dedup.flag_duplicate_candidates(docs).filter("is_suspect"),
            "row.doc_id",
        )
    )
    assert set(zip(range(0, 6000, 3))) <= candidates and len(candidates) < 2020


@pytest.mark.parametrize(
    "spare_bits", [exact_dedup.SPARE_BITS, -6], ids=["usual", "colliding"]
)
def test_deduplicates_by_exact_bytes_despite_hash_collisions(
    spark, tmp_path, configure, spare_bits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_with_duplicates = [(n, f"t{n % 70}") for n in range(30, 130)]
    docs = build_documents(
        spark, EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS + rows_with_duplicates
    )
    groups_df = copy_groups(with_conflicting_columns(docs), spare_bits)
    assert_matches_sql(
        groups_df,
        build_statement("exact_copies"),
        write_tables(tmp_path, documents=docs),
    )
    retained_df = groups_df.filter("kept").select("doc_id", "text_sha256").distinct()
    assert to_sorted_tuples(
        drop_copies(docs, spare_bits), "doc_id"
    ) == to_sorted_tuples(retained_df, "doc_id")


def test_large_partitions_are_exchanged_in_batches_across_more_hash_ranges(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(exact_dedup, "ROWS_PER_OWNER", 10)
    docs = build_documents(
        spark, [(n, f"t{n % 150}") for n in range(200)], partitions=2
    )
    folder = write_tables(tmp_path, documents=docs)
    assert_matches_sql(copy_groups(docs), build_statement("exact_copies"), folder)


def test_keeps_one_unmodified_row_per_text(spark):
    deduplicated_df = drop_copies(
        with_conflicting_columns(build_documents(spark, EDGE_CASE_ROWS))
    )
    expected = [EDGE_CASE_ROWS[i] for i in (1, 2, 3, 4, 5, 6, 8, 9, 12)]
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        with_conflicting_columns(build_documents(spark, expected))
    )
    for operator in (copy_groups, drop_copies):
        assert operator(build_documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.exact_copies(spark, sample), build_statement("exact_copies"), sample
    )
