"""Attach per-row results to documents without shuffling the documents.

A join on ID would shuffle all the text once the results are too large to broadcast. Instead, the
table's partitioning is fixed and rows are sorted within partitions. Results are repartitioned to
their row's source partition, sorted the same way, and zipped with the rows as those are re-read.
IDs are not used for matching, so they may be null or duplicated. Nothing is cached: a failed task
simply re-reads its partition.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    date_from_unix_date,
    explode,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tillpoints.llm.rows import or_empty

_NONDETERMINISTIC_INPUT_ERROR = (
    "the documents differed between two readings; store them before this step"
)

# Java string and date objects would alter invalid UTF-8 and ancient dates, and are slower to create.
_ENCODERS = {
    "string": methodcaller("cast", "binary"),
    "date": unix_date,
    "timestamp": unix_micros,
}
_DECODERS = {
    "string": methodcaller("cast", "string"),
    "date": date_from_unix_date,
    "timestamp": timestamp_micros,
}


def zip_dataframes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip two DataFrames with equal per-partition row counts into ``left`` and ``right`` structs.

    The DataFrame API has no zip, so this zips the underlying RDDs. All rows stay in the JVM.
    """
    spark = left.sparkSession
    pair_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    pair_encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    zipped = spark._jsparkSession.createDataset(pair_rdd.rdd(), pair_encoder)
    return DataFrame(zipped.toDF(), spark).toDF("left", "right")


class AnchoredTable:
    """A non-empty table with fixed partitioning, sorted by ``key`` within each partition.

    Results for rows with equal keys must be interchangeable.

    Attributes:
        rows: The full ``row`` struct, its ``key``, and its source partition ID (``home``).
    """

    def __init__(self, df: DataFrame, key: Column):
        spark, self._columns = df.sparkSession, df.dtypes
        keyed_df = df.select(self._converted(struct("*"), _ENCODERS), key.alias("key"))
        # Each query recomputes file splits based on the current executors. An RDD's splits are fixed.
        sorted_rdd = keyed_df.sortWithinPartitions("key")._jdf.javaRDD()
        self._partitions = sorted_rdd.getNumPartitions()
        self._packed = DataFrame(
            spark._jsparkSession.createDataFrame(sorted_rdd, keyed_df._jdf.schema()),
            spark,
        )
        partition_id = spark_partition_id().alias("home")
        self.rows = self._packed.select(
            self._converted(col("row"), _DECODERS), "key", partition_id
        )

    def _converted(self, row: Column, converters: dict[str, Callable]) -> Column:
        fields = (
            (converters[dtype](row[name]) if dtype in converters else row[name]).alias(
                name
            )
            for name, dtype in self._columns
        )
        return struct(*fields).alias("row")

    def sent_home(self, results: DataFrame, sort_col: str) -> DataFrame:
        """Repartition results to their source partition (``home``) and sort each by ``sort_col``."""
        return results.repartitionById(self._partitions, "home").sortWithinPartitions(
            sort_col
        )

    def beside(self, results: DataFrame, result_col: str) -> DataFrame:
        """Zip the rows with their results, returning ``row``, ``key`` and ``result_col``.

        The results must have the same partitioning and sort order as the rows.
        """
        keys_match = col("left.key") == col("right.key")
        result = when(keys_match, col("right")[result_col]).otherwise(
            raise_error(_NONDETERMINISTIC_INPUT_ERROR)
        )
        zipped_df = zip_dataframes(self._packed, results.select("key", result_col))
        row = self._converted(col("left.row"), _DECODERS)
        return zipped_df.select(row, "left.key", result.alias(result_col))


def content_key(*columns: str) -> Column:
    """Hash the given columns and ``text`` into a key shared only by duplicate rows."""
    return xxhash64(*columns, or_empty("text")).alias("key")


def replicate_rows(
    docs: DataFrame,
    columns: list[str],
    compute_copies: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replicate each full row of ``docs`` the number of times given by ``compute_copies``.

    ``compute_copies`` receives ``columns``, ``text``, their `content_key` and ``home``. For each
    input row it must return one row with the same ``key`` and ``home``, and a ``copies`` count.
    """
    if docs.isEmpty():
        return docs
    anchored = AnchoredTable(docs, content_key(*columns))
    projected_df = anchored.rows.select(
        *(f"row.{name}" for name in [*columns, "text"]), "key", "home"
    )
    copy_counts = anchored.sent_home(
        compute_copies(projected_df).select("home", "key", "copies"), "key"
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies")))
    return (
        anchored.beside(copy_counts, "copies")
        .select("row", exploded_copies)
        .select("row.*")
    )
