"""Test corpus pipeline stages on synthetic cases and the full pipeline on edge-case tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.building import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_spam_variants,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillpoints.llm import pieces
from tillpoints.session import create_literal_df

CLEAN_DOCS = [(n, generate_text(n, 200), "en", "ab"[n % 2]) for n in range(28)]

# Synthetic low-quality text: too short, repetitive, or full of symbols that trusted documents lack.
LOW_QUALITY_DOCS = [(100, "too short"), (101, "again and " * 40)]
LOW_QUALITY_DOCS += [
    (102 + n, generate_text(100 + n, 200).replace(" ", "$$$ ")) for n in range(4)
]


def build_labels(spark, doc_ids):
    return create_literal_df(
        spark, [(doc_id, 1) for doc_id in doc_ids], "doc_id long, quality int"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    exact_duplicate = (200, *CLEAN_DOCS[0][1:])
    near_duplicate = (201, CLEAN_DOCS[1][1].replace(" ", "\n", 3), "en", "b")
    docs = build_documents(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, exact_duplicate, near_duplicate]
    )
    folder = write_tables(
        tmp_path, documents=docs, labels=build_labels(spark, range(14))
    )
    retained_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{folder}/{name}")
        retained_ids[name] = [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]

    assert retained_ids["quality"] == [*range(28), 200, 201]
    assert retained_ids["exact_dedup"] == [*range(1, 28), 200, 201]
    assert retained_ids["near_dedup"] == [*range(1, 28), 200]
    assert set(retained_ids["mix"]) < set(retained_ids["near_dedup"])
    assert Counter(to_sorted_tuples(docs, "source")) == {("a",): 20, ("b",): 8}
    decoded = pieces.decode(corpus_pipeline.run(spark, folder))
    assert to_sorted_tuples(decoded) == to_sorted_tuples(docs, "doc_id", "text")


def test_quality_stage_removes_bulk_templated_spam(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 200)) for n in range(300)]
    docs = build_documents(
        spark, [*clean_rows, *enumerate(generate_spam_variants(3000), 1000)]
    )
    folder = write_tables(tmp_path, labels=build_labels(spark, range(100)))
    assert (
        to_sorted_tuples(
            corpus_pipeline.filter_quality(spark, docs, folder), "doc_id", "text"
        )
        == clean_rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    docs = with_conflicting_columns(build_documents(spark, rows))
    folder = write_tables(tmp_path, documents=docs, labels=build_labels(spark, []))
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert all(row.round_trip and row.n_tokens for row in encoded)
    assert {row.doc_id for row in encoded} == ({-11, 6, 7, None} if rows else set())


def test_missing_tokenizer_raises_before_any_stage_runs(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "/no/such/corpus")
