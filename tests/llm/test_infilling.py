"""Tests for the fill-in-the-middle transform: parity with a slicing reference, and round trips."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from tests.building import to_sorted_tuples
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillpoints.check_sql import build_statement
from tillpoints.llm import infilling, queries
from tillpoints.session import create_literal_df

# Synthetic texts containing many complete and partial sentinel tokens.
EDGE_CASE_DOCS = [
    (n, "".join(Random(n).choices("<<>>PSM😀é", k=n % 25))) for n in range(300)
]


@pytest.mark.parametrize("piece_units", [1, 7, 8192])
def test_transform_matches_reference_and_round_trips(spark, piece_units):
    rows = EDGE_CASE_DOCS + [row[:2] for row in EDGE_CASE_ROWS if piece_units > 1]
    docs = with_conflicting_columns(build_documents(spark, rows))
    config = infilling.InfillingConfig(piece_units=piece_units)
    expected = [brute_force.infill_document(*row) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}

    outputs = infilling.transform(docs, config)
    assert Counter(to_sorted_tuples(outputs)) == Counter(expected)
    restored = infilling.restore(outputs.select("doc_id", "form", "output"), config)
    assert Counter(to_sorted_tuples(restored)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert Counter(
        to_sorted_tuples(infilling.compute_digests(docs, config))
    ) == Counter(
        (
            *metadata,
            *(sha256(value.encode()).hexdigest() for value in (output, text or "")),
        )
        for (*metadata, output), (_, text) in zip(expected, rows)
    )


@given(st.integers(), st.text("[]premidsuf_x"), st.integers(1, 9), st.integers(1, 9))
def test_restore_is_independent_of_chunk_boundaries(
    doc_id, text, piece_units, chunk_size
):
    config = infilling.InfillingConfig(
        7, 100, 50, ("[pre]", "[middle]", "[s]"), piece_units
    )
    form, *lengths = config.cut(doc_id, text)
    output = "".join(
        piece for _, piece in sorted(config.output_pieces(text, form, *lengths))
    )
    stream = (
        output[offset : offset + chunk_size]
        for offset in range(0, len(output), chunk_size)
    )
    assert (
        "".join(piece for _, piece in sorted(config.original_pieces(stream, form)))
        == text
    )


def test_digests_shuffle_once_without_skew_from_duplicates(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(0, 4000, 1, 16).withColumns(
        {"doc_id": lit(1), "text": lit(generate_text(1))}
    )
    result_df = infilling.compute_digests(docs)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(result_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 1500


def test_restore_rejects_output_with_missing_sentinel(spark):
    schema = "doc_id long, form string, output string"
    nulls_df = create_literal_df(spark, [(None, None, None), (2, None, "<P>")], schema)
    assert to_sorted_tuples(infilling.restore(nulls_df)) == [(2, "<P>"), (None, "")]
    with pytest.raises(Exception, match="lacks its <M>"):
        infilling.restore(
            create_literal_df(spark, [(1, "psm", "<P>a<S>b")], schema)
        ).collect()


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "##,a,b", "ab,bc,d"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        infilling.InfillingConfig(sentinels=tuple(marks.split(",")))


@pytest.mark.parametrize("inputs", ["supplied", "odd", "empty"])
def test_query_matches_reference_sql(spark, sample, tmp_path, inputs):
    docs = build_documents(
        spark, EDGE_CASE_ROWS + EDGE_CASE_DOCS if inputs == "odd" else []
    )
    data_dir = (
        sample if inputs == "supplied" else write_tables(tmp_path, documents=docs)
    )
    result_df = queries.infilling_digests(spark, data_dir)
    assert_matches_sql(result_df, build_statement("infilling_digests"), data_dir)
