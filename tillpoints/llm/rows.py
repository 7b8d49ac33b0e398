"""Helpers for reading corpus tables and applying Python functions to their text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillpoints.operators.joins import estimated_bytes

WORD = r"[^\x20\x09-\x0D]+"

# Target size of each Arrow batch sent to Python. A single larger text is never split.
BATCH_BYTES = 2 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ROW_BYTES = 64
_SMALL_TABLE_BYTES_PER_CORE = 16 * 1024 * 1024


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and apply `repartition_small_table`."""
    return repartition_small_table(
        spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    )


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) <= cores * _SMALL_TABLE_BYTES_PER_CORE
    return (
        df.repartition(cores) if is_small and 2 * len(df.inputFiles()) <= cores else df
    )


def or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def map_batches(df: DataFrame, fn: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` in batches of about `BATCH_BYTES`, unless the session sets a batch size.

    With Spark's default of 64 MB, each task uses several times that in off-heap memory.
    Invalid UTF-8 in string columns is replaced with U+FFFD before it reaches Python.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    utf8_cols = {
        name: make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(utf8_cols).mapInArrow(fn, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to the Arrow schema for a task's output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def map_rows(
    df: DataFrame, fn: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``fn`` to each partition's row iterator, in order, producing rows with schema ``ddl``.

    Rows are transferred in Arrow batches, sized to account for the length of any ``text`` column.
    """
    schema = arrow_schema(ddl)
    text_index = schema.get_field_index("text")

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        buffer, size = [], 0
        for row in fn(chain.from_iterable(starmap(zip, columns))):
            buffer.append(row)
            size += _ROW_BYTES + (len(row[text_index] or "") if text_index >= 0 else 0)
            if size >= BATCH_BYTES:
                yield to_batch(buffer, schema)
                buffer, size = [], 0
        yield to_batch(buffer, schema)

    return map_batches(df, map_partition, ddl)


def map_texts(
    df: DataFrame,
    input_cols: Sequence[str],
    make_fn: Callable[[], Callable[..., tuple]],
    ddl: str,
) -> DataFrame:
    """Replace the text columns ``input_cols`` with the ``ddl`` columns, computed in Arrow batches.

    Each task calls ``make_fn`` once to create the function that maps a row's inputs to its outputs.
    """
    passthrough_schema = df.drop(*input_cols).schema
    result_schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make_fn()
        for batch in batches:
            values = (batch[name].to_pylist() for name in input_cols)
            result_batch = to_batch(list(map(fn, *values)), result_schema)
            columns = (
                batch.select(passthrough_schema.names).columns + result_batch.columns
            )
            yield pa.record_batch(
                columns, names=passthrough_schema.names + result_schema.names
            )

    return map_batches(
        df,
        map_partition,
        StructType(passthrough_schema.fields + StructType.fromDDL(ddl).fields),
    )
