"""Helpers for building small test inputs from dictionaries. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillpoints.sources import schemas


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema. Decimals may be numbers or strings."""
    schema = to_arrow_schema(schemas.INPUTS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        row
        | {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def build_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the named input's schema. See ``build_arrow_table``."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), schemas.INPUTS[table_name]
    )


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUTS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_ledger_entry(day: int, customer_id: str | None = "C1", **columns) -> dict:
    """Return a zero-value accrual ledger entry, with ``columns`` overriding the defaults."""
    return {
        "day": day,
        "month": day // 100,
        "chain_code": "01",
        "store_code": "S001",
        "product_code": "P1",
        "ticket_id": f"T{day}",
        "customer_id": customer_id,
        "discount_gross": 0,
        "discount_net": 0,
        "net_identified": 0,
        "net": 0,
        "points_redeemed": 0,
        "points_accrued": 0,
        "entry_type": "1",
    } | columns


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with decimals as strings."""
    return sorted(
        (
            tuple(str(value) if isinstance(value, Decimal) else value for value in row)
            for row in df.select(*columns or ["*"]).collect()
        ),
        key=lambda row: [(value is None, value) for value in row],
    )


def list_parquet_files(folder: str | Path) -> set[Path]:
    """Return the Parquet files under ``folder``. Spark generates new file names on every write."""
    return set(Path(folder).rglob("*.parquet"))
