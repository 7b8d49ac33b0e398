"""Tests that replication counts apply to the correct rows and rows stay in their partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.building import to_sorted_tuples
from tests.llm.corpus import build_documents, generate_text
from tillpoints.llm.anchoring import replicate_rows


def by_remainder(keyed):
    return keyed.repartition(5).withColumn("copies", (col("doc_id") % 3).cast("int"))


@pytest.mark.parametrize("partitions", [1, 4, 60])
def test_replicated_rows_stay_in_source_partition(spark, partitions):
    docs = build_documents(
        spark, [(n, generate_text(n, 3)) for n in range(50)], partitions
    )
    replicated_df = replicate_rows(
        docs.withColumn("was", spark_partition_id()), ["doc_id"], by_remainder
    )
    actual = to_sorted_tuples(
        replicated_df, "doc_id", col("was") == spark_partition_id()
    )
    assert actual == [(n, True) for n in range(50) for _ in range(n % 3)]


def test_file_splits_are_stable_when_parallelism_changes(spark, tmp_path, configure):
    build_documents(spark, [(n, generate_text(n)) for n in range(90)], 9).write.parquet(
        str(tmp_path / "docs")
    )

    def assign_copy_counts(keyed):
        configure({"spark.sql.files.minPartitionNum": "1"})
        return by_remainder(keyed)

    assert (
        replicate_rows(
            spark.read.parquet(str(tmp_path / "docs")), ["doc_id"], assign_copy_counts
        ).count()
        == 90
    )


def test_preserves_columns_of_any_type(spark):
    extra_columns = {
        "moment": "TIMESTAMP '1582-10-10 01:02:03.456789'",
        "local": "TIMESTAMP_NTZ '2024-03-10 02:30'",
        "day": "DATE '1582-10-10'",
        "amount": "1.50BD",
        "nested": "map('a', array(named_struct('b', X'00FF'), NULL))",
        "broken": "string(X'C328')",
    }
    docs = build_documents(spark, [(1, "x")]).withColumns(
        {k: expr(v) for k, v in extra_columns.items()}
    )
    hex_columns = [F.hex(col(name).cast("string")) for name in extra_columns]
    assert to_sorted_tuples(
        replicate_rows(docs, ["doc_id"], by_remainder), *hex_columns
    ) == to_sorted_tuples(docs, *hex_columns)


def test_raises_on_row_key_mismatch(spark):
    def assign_mismatched_keys(keyed):
        return by_remainder(keyed).withColumn("key", lit(0).cast("long"))

    with pytest.raises(Exception, match="differed between two readings"):
        replicate_rows(
            build_documents(spark, [(1, "x")]), ["doc_id"], assign_mismatched_keys
        ).collect()
