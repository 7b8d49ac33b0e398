"""Test slot table balance and stability, and shard writes."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from tests.building import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import queries, sharding
from tillpoints.llm.sharding import SLOTS, build_slot_table, make_shard_names


def test_assigns_preferred_free_slots_round_robin():
    shards, table = ["a", "b", "c"], [None] * 31
    preferences = {
        shard: list(sharding.slot_preferences(shard, 31)) for shard in shards
    }
    assert all(sorted(order) == list(range(31)) for order in preferences.values())
    for turn in range(31):
        shard = shards[turn % 3]
        table[
            min(
                (slot for slot in range(31) if not table[slot]),
                key=preferences[shard].index,
            )
        ] = shard
    assert build_slot_table(["c", "a", "b", "a"], 31) == table


def test_slots_are_balanced_and_adding_a_shard_reassigns_few():
    before = build_slot_table(make_shard_names(64))
    after = build_slot_table(make_shard_names(65))
    assert set(Counter(before).values()) == {1024, 1025}
    moves_between_existing_shards = sum(
        old != new != "shard-00064" for old, new in zip(before, after)
    )
    assert moves_between_existing_shards < 0.01 * SLOTS


@pytest.mark.parametrize(
    "shards, slots", [(3, 100), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(make_shard_names(shards), slots)


def test_shard_assignment_does_not_shuffle(spark):
    assigned_df = sharding.place(spark.range(10), ["a", "b"], key="id", slots=7)
    assert (
        "hashpartitioning"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_writes_all_edge_case_rows(spark, tmp_path, rows):
    docs = with_conflicting_columns(build_documents(spark, rows))
    stored_df = sharding.write_shards(
        docs, str(tmp_path / "out"), ["01", "02", "03"], slots=101
    )
    assert stored_df.columns == [*docs.columns, "slot_", "shard_"]
    assert to_sorted_tuples(stored_df.drop("shard_", "slot_")) == to_sorted_tuples(docs)
    assignments = set(to_sorted_tuples(stored_df, "doc_id", "shard_"))
    assert len(assignments) == len({row[0] for row in rows})
    assert {path.name for path in tmp_path.glob("out/*=*")} == {
        f"shard_={shard}" for _, shard in assignments
    }


def test_sample_document_shards_match_slot_table(spark, sample):
    table = build_slot_table(make_shard_names(queries.SHARDS))
    expected = []
    for doc_id in sorted(read_rows_by_id(sample, "documents")):
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42)
        slot = int.from_bytes(digest, signed=True) % SLOTS
        expected.append((doc_id, table[slot], slot))
    assert to_sorted_tuples(queries.document_shards(spark, sample)) == expected
