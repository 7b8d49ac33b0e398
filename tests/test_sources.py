"""Tests for reading named input sources and writing warehouse tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.building import (
    list_parquet_files,
    make_ledger_entry,
    build_dataframe,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tillpoints import Inputs, Scope, Source, Warehouse
from tillpoints.sources.inputs import MissingSourceError
from tillpoints.sources.schemas import SchemaError

# Synthetic strings that delimited formats tend to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 01 ",
    '"',
    '""',
    'a"b,c',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#x",
    "é中😀",
]
EDGE_CASE_STRINGS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "\t",
    "'",
    "x" * 5000,
    "␛",
    "␛n",
    "␛e\n",
]


@pytest.mark.parametrize("format_name", ["csv", "json", "orc", "parquet", "table"])
def test_round_trip_preserves_all_values(spark, tmp_path, format_name):
    loaded_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    base_line = {
        "day": 0,
        "gross": "-9999999999999999.99",
        "quantity": "0.001",
        "loaded_at": loaded_at,
    }
    lines = [
        base_line | {"chain_code": text, "promo_code": text}
        for text in EDGE_CASE_STRINGS
    ] * 2 + [{}]
    df = build_dataframe(spark, "sales_lines", lines)
    if format_name == "table":
        source = Source("awkward_sales", "table", {"path": str(tmp_path / "sales")})
    else:
        source = Source(str(tmp_path / "sales"), format_name)
    source.create(df)
    assert_same_rows(Inputs(spark, {"sales_lines": source}).raw("sales_lines"), df)


def test_escaped_csv_file_is_splittable(spark, tmp_path, configure):
    df = build_dataframe(
        spark, "products", [{"product_name": text} for text in EDGE_CASE_STRINGS] * 40
    )
    source = Source(str(tmp_path / "products"), "csv", escaped=True)
    source.create(df.coalesce(1))
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    actual_df = Inputs(spark, {"products": source}).raw("products")
    assert actual_df.select(spark_partition_id()).distinct().count() > 5
    assert_same_rows(actual_df, df)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_external_csv_preserves_quoted_newlines_and_escape_characters(
    spark, tmp_path, ending
):
    lines = ["product_key,product_code", '1,"x\ny,z"', '2,"a\r\nb\\n"', "3,␛n"]
    (tmp_path / "d.csv").write_bytes(ending.join(lines).encode())
    df = Inputs(spark, {"dim_product": Source(str(tmp_path), "csv")}).raw("dim_product")
    assert to_sorted_tuples(df) == [(1, "x\ny,z"), (2, "a\r\nb\\n"), (3, "␛n")]


def test_direct_read_fails_on_malformed_record(spark, tmp_path):
    # The invalid key is synthetic test data.
    (tmp_path / "d.csv").write_text("product_key,product_code\nn/a,P1\n")
    with pytest.raises(Exception, match="MALFORMED"):
        Inputs(spark, {"dim_product": Source(str(tmp_path), "csv")}).raw(
            "dim_product"
        ).collect()


@pytest.mark.parametrize("format_name", ["csv", "json", "parquet"])
def test_resolves_columns_by_name_and_reports_missing_columns(
    spark, tmp_path, format_name
):
    df = build_dataframe(
        spark, "dim_store", [{"store_key": 7, "store_code": "007", "chain_key": 1}]
    )
    reordered, incomplete = (
        Source(str(tmp_path / name), format_name) for name in ("a", "b")
    )
    reordered.create(df.select(lit("x").alias("extra"), *reversed(df.columns)))
    incomplete.create(df.drop("chain_key"))
    assert_same_rows(Inputs(spark, {"dim_store": reordered}).raw("dim_store"), df)
    with pytest.raises(SchemaError, match="dim_store lacks the columns chain_key"):
        Inputs(spark, {"dim_store": incomplete}).raw("dim_store")


def test_omitted_json_fields_are_read_as_null(spark, tmp_path):
    (tmp_path / "d.json").write_text('{"product_key": 1}\n{"product_code": "01"}\n')
    inputs = Inputs(spark, {"dim_product": Source(str(tmp_path), "json")})
    assert to_sorted_tuples(inputs.raw("dim_product")) == [(1, None), (None, "01")]


@pytest.mark.parametrize(
    "source", [None, Source("/no/such/place"), Source("no_such", "table")]
)
def test_missing_source_error_includes_input_name(spark, source):
    with pytest.raises(MissingSourceError, match="calendar"):
        Inputs(spark, {"calendar": source} if source else {}).raw("calendar")


def test_allows_type_widening_and_rejects_incompatible_types(spark):
    def make_inputs(data_type):
        return Inputs(
            spark, {"calendar": spark.sql(f"SELECT CAST(1 AS {data_type}) AS day")}
        )

    assert make_inputs("int").raw("calendar").dtypes == [("day", "bigint")]
    for data_type in ("string", "double", "decimal(18,2)"):
        with pytest.raises(SchemaError, match="calendar.day"):
            make_inputs(data_type).raw("calendar")


@pytest.fixture
def ledger(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).ledger
    entries = [
        make_ledger_entry(20240100 + day, chain_code=code)
        for code in ("01", "02")
        for day in (1, 2, 3)
    ]
    table.append(build_dataframe(spark, "ledger_history", entries))
    return table


def test_replace_days_clears_stale_partitions_and_writes_only_in_scope(spark, ledger):
    scope = Scope(("01",), 20240102, 20240104)
    untouched_files = list_parquet_files(f"{ledger.path}/chain_code=02")
    untouched_files |= list_parquet_files(f"{ledger.path}/chain_code=01/day=20240101")
    batch_df = build_dataframe(
        spark,
        "ledger_history",
        [make_ledger_entry(20240103, "new"), make_ledger_entry(20240104, "new")],
    )
    for _ in range(2):
        ledger.replace_days(batch_df, scope)
        chain_df = ledger.read().filter("chain_code = '01'")
        expected = [(20240101, "C1"), (20240103, "new"), (20240104, "new")]
        assert to_sorted_tuples(chain_df, "day", "customer_id") == expected
        assert len(untouched_files) == 4 and untouched_files <= list_parquet_files(
            ledger.path
        )


def test_replace_days_rejects_out_of_scope_rows_without_writing(spark, ledger):
    files_before = list_parquet_files(ledger.path)
    batch_df = build_dataframe(
        spark,
        "ledger_history",
        [make_ledger_entry(20240101), make_ledger_entry(20240102)],
    )
    with pytest.raises(Exception, match="outside the days being replaced"):
        ledger.replace_days(batch_df, Scope(("01",), 20240102, 20240103))
    assert list_parquet_files(ledger.path) == files_before


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.drop("net"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.withColumn("net", col("net").cast("double")),
    ],
)
def test_append_rejects_schema_mismatch(ledger, damage):
    with pytest.raises(SchemaError):
        ledger.append(damage(ledger.read()))
    assert ledger.read().count() == 6
