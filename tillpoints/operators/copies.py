"""Collapse duplicate rows into counts and expand them again. A row may have billions of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tillpoints.session import get_shuffle_partitions

COPIES_PER_CHUNK = 50_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Nulls compare equal."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def expand_copies(
    row_counts: DataFrame, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across tasks to avoid skew."""
    copies = col("copies")
    chunks = row_counts.filter(copies > 0).withColumn(
        "_done", explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    )
    copies_in_chunk = least(copies - col("_done"), lit(chunk_size))
    return (
        chunks.repartition(
            get_shuffle_partitions(row_counts.sparkSession), *chunks.columns
        )
        .withColumn("_copy", explode(sequence(lit(1), copies_in_chunk)))
        .drop("copies", "_done", "_copy")
    )


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Subtract rows like ``exceptAll``, without expanding all copies of a row in a single task."""
    signed = df.withColumn("_sign", lit(1)).unionByName(
        other.withColumn("_sign", lit(-1))
    )
    return expand_copies(signed.groupBy(df.columns).agg(F.sum("_sign").alias("copies")))
