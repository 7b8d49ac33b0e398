"""Assertions for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _normalize_table(table: pa.Table) -> tuple[list[tuple[str, str]], pa.Table]:
    relation = duckdb.connect().from_arrow(table)
    schema = list(zip(relation.columns, map(str, relation.types)))
    sort_columns = sorted(schema, key=lambda column: column[1] == "DOUBLE")
    order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
    return schema, relation.order(order_by).to_arrow_table()


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Only doubles are compared approximately."""
    (actual_schema, actual), (expected_schema, expected) = _normalize_table(
        actual
    ), _normalize_table(expected)
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, data_type in actual_schema:
        if data_type == "DOUBLE":
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((name, a, b) for a, b in row_pairs if a[name] != b[name])
            )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, including duplicate counts."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that a DataFrame matches the result of running ``sql`` on the tables in ``folder``."""
    assert_same_tables(
        actual.toArrow(), connect_duckdb(folder).sql(sql).to_arrow_table()
    )
