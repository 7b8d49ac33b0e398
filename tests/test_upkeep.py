"""Tests for ledger repair, product dimension updates, balance merges and feed validation."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.building import (
    list_parquet_files,
    make_ledger_entry,
    build_dataframe,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tillpoints import Inputs, Programme, Warehouse
from tillpoints.plans.balances import MonthlyBalanceStore
from tillpoints.plans.dimensions import add_missing_products
from tillpoints.plans.erasure import erase_absent_members
from tillpoints.plans.repair import repair_double_loads
from tillpoints.quality.validation import FeedTables, validate_pos, validate_sales
from tillpoints.sources import schemas
from tillpoints.sources.tables import Table


def test_repair_preserves_legitimate_duplicates(spark, tmp_path):
    row_counts_by_day = {
        20240101: {"A": 2, "B": 3},
        20240102: {"A": 12, "B": 18, None: 27},
    }
    entries = [
        make_ledger_entry(day, customer)
        for day, counts in row_counts_by_day.items()
        for customer, count in counts.items()
        for _ in range(count)
    ]
    ledger = Warehouse(spark, str(tmp_path)).ledger
    ledger.append(build_dataframe(spark, "ledger_history", entries))
    untouched_files = list_parquet_files(f"{ledger.path}/chain_code=01/day=20240101")

    metric_columns = ("load_count", "rows_before", "rows_after")
    assert to_sorted_tuples(repair_double_loads(ledger), *metric_columns) == [
        (1, 5, 5),
        (3, 57, 19),
    ]
    assert to_sorted_tuples(repair_double_loads(ledger), *metric_columns) == [
        (1, 5, 5),
        (1, 19, 19),
    ]
    assert untouched_files <= list_parquet_files(ledger.path)
    assert spark.read.parquet(f"{ledger.path}_rewrites/number=1/rows").count() == 0


def test_new_products_are_assigned_surrogate_keys_once(spark, tmp_path):
    dimension = Table(spark, str(tmp_path / "dim"), schemas.DIM_PRODUCT)
    dimension.append(
        build_dataframe(
            spark, "dim_product", [{"product_key": 40, "product_code": "b "}]
        )
    )
    codes = ["é", "b", "a", "a ", "Z", "", " ", None]
    products_df = build_dataframe(
        spark, "products", [{"product_code": code} for code in codes]
    )
    dimension_rows = [(40, "b "), (41, "Z"), (42, "a"), (43, "é")]
    expected_first, expected_rerun = (
        [(*row, int(row[0] > max_key)) for row in dimension_rows]
        for max_key in (40, 43)
    )
    assert (
        to_sorted_tuples(add_missing_products(dimension, products_df)) == expected_first
    )
    assert (
        to_sorted_tuples(add_missing_products(dimension, products_df)) == expected_rerun
    )


def test_duplicate_product_key_raises(spark, tmp_path):
    dimension = Table(spark, str(tmp_path / "dim"), schemas.DIM_PRODUCT)
    dimension.append(build_dataframe(spark, "dim_product", [{"product_key": 1}] * 2))
    with pytest.raises(RuntimeError, match="not unique"):
        add_missing_products(dimension)


def test_merge_month_is_idempotent_and_enforces_order(spark, tmp_path):
    days = (20231105, 20231205, 20240105)
    ledger_df = build_dataframe(
        spark,
        "ledger_history",
        [make_ledger_entry(day, points_accrued=5) for day in days],
    )
    balance_store = MonthlyBalanceStore(spark, str(tmp_path))
    assert balance_store.merge_month(ledger_df, 202312)
    with pytest.raises(ValueError, match="comes before"):
        balance_store.merge_month(ledger_df, 202311)

    # Simulate a crash during a merge, which leaves a directory without a success marker.
    (tmp_path / "month=202401").mkdir()
    assert balance_store.applied_months() == [202312]
    assert [balance_store.merge_month(ledger_df, 202401) for _ in range(2)] == [
        True,
        False,
    ]
    assert to_sorted_tuples(balance_store.read()) == [
        ("C1", "10.000", 0, "10.000", 20231205, 20240105)
    ]


@pytest.mark.parametrize(
    "feed, master, validate",
    [
        ("sales_lines", "products", validate_sales),
        ("pos_lines", "stores", validate_pos),
    ],
)
def test_validation_stores_every_row_unchanged(
    spark, tmp_path, odd_folder, feed, master, validate
):
    inputs = Inputs.from_folder(spark, odd_folder)
    target = FeedTables(spark, str(tmp_path), feed)
    for _ in range(2):
        validate(
            inputs.raw(feed),
            inputs.raw(master),
            inputs.raw("calendar"),
            target,
            Programme(),
        )
    accepted_df = target.accepted.read()
    quarantine_df = target.quarantine.read()
    assert_same_rows(accepted_df.union(quarantine_df).drop("status"), inputs.raw(feed))
    assert to_sorted_tuples(accepted_df.select("status").distinct()) == [("ok",)]
    assert quarantine_df.filter("status = 'ok'").isEmpty()


def test_deduplication_keeps_earliest_loaded_scan(spark, tmp_path):
    base_scan = {
        "day": 20240301,
        "time": "10:00",
        "register": "1",
        "ticket_number": "1",
    }
    early = datetime(2024, 3, 1)
    late = datetime(2024, 3, 2)
    arrivals = [("P", None), ("P", late), ("P ", early), ("P ", early)]
    scans = [
        base_scan | {"product_code": code, "loaded_at": time} for code, time in arrivals
    ]
    stores_df = build_dataframe(spark, "stores", [{"legacy_store_code": "0"}])
    calendar_df = build_dataframe(spark, "calendar", [{"day": 20240301}])
    target = FeedTables(spark, str(tmp_path), "pos_lines")
    validate_pos(
        build_dataframe(spark, "pos_lines", scans),
        stores_df,
        calendar_df,
        target,
        Programme(),
    )
    assert to_sorted_tuples(target.accepted.read(), "product_code", "loaded_at") == [
        ("P ", early)
    ]
    assert to_sorted_tuples(target.quarantine.read(), "status") == [("repeat",)] * 3


def test_catch_up_recomputes_balances_for_partial_and_corrected_months(spark, tmp_path):
    def build_ledger(points_by_day):
        entries = [
            make_ledger_entry(day, points_accrued=points)
            for day, points in points_by_day.items()
        ]
        return build_dataframe(spark, "ledger_history", entries)

    balance_store = MonthlyBalanceStore(spark, str(tmp_path))
    mid_month = {20231205: 1, 20240114: 10}
    assert balance_store.catch_up(build_ledger(mid_month)) == [202312, 202401]
    month_end = mid_month | {20240131: 100}
    assert balance_store.catch_up(build_ledger(month_end)) == [202401]
    assert to_sorted_tuples(balance_store.read(), "balance", "last_day") == [
        ("111.000", 20240131)
    ]

    files_before = list_parquet_files(tmp_path)
    assert balance_store.catch_up(build_ledger(month_end)) == []
    assert not balance_store.merge_month(build_ledger(month_end), 202401)
    with pytest.raises(ValueError, match="lacks 202401"):
        balance_store.merge_month(build_ledger({20231205: 2}), 202312)
    assert list_parquet_files(tmp_path) == files_before

    assert balance_store.catch_up(build_ledger(month_end | {20231205: 2})) == [
        202312,
        202401,
    ]
    assert to_sorted_tuples(balance_store.read(), "balance") == [("112.000",)]


def test_erases_members_inactive_for_at_least_90_days(spark, tmp_path):
    visits = [
        (20231001, "due"),
        (20231102, "due"),
        (20231102, "due"),
        (20231102, "stays"),
    ]
    visits += [(20231103, "stays"), (20240131, None)]
    ledger = Warehouse(spark, str(tmp_path)).ledger
    ledger.append(
        build_dataframe(
            spark,
            "ledger_history",
            [make_ledger_entry(*visit, net=5) for visit in visits],
        )
    )
    untouched_files = list_parquet_files(f"{ledger.path}/chain_code=01/day=20231103")

    assert erase_absent_members(ledger).chain_days == {
        ("01", 20231001),
        ("01", 20231102),
    }
    expected = [
        make_ledger_entry(day, None if name == "due" else name, net=5)
        for day, name in visits
    ]
    assert_same_rows(ledger.read(), build_dataframe(spark, "ledger_history", expected))
    files_after = list_parquet_files(tmp_path)
    assert untouched_files <= files_after and not any(
        b"due" in path.read_bytes() for path in files_after
    )
    assert (
        not erase_absent_members(ledger).chain_days
        and list_parquet_files(tmp_path) == files_after
    )


@pytest.mark.parametrize(
    "job, customers",
    [(erase_absent_members, ["B", "B", None, None]), (repair_double_loads, ["A", "B"])],
)
def test_rewrite_recovers_from_crash_after_deleting_old_files(
    spark, tmp_path, monkeypatch, job, customers
):
    def clear_partition_and_fail(table, df):
        empty_df = df.limit(0).drop("chain_code", "day")
        empty_df.write.parquet(
            f"{table.path}/chain_code=01/day=20230901", mode="overwrite"
        )
        raise ConnectionError

    ledger = Warehouse(spark, str(tmp_path)).ledger
    entries = [make_ledger_entry(20230901, customer) for customer in "ABAB"] + [
        make_ledger_entry(20240131, "B")
    ]
    ledger.append(build_dataframe(spark, "ledger_history", entries))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(type(ledger), "overwrite_days", clear_partition_and_fail)
        job(ledger)
    assert ledger.read().count() == 1

    job(ledger)
    expected = [*((20230901, customer) for customer in customers), (20240131, "B")]
    assert to_sorted_tuples(ledger.read(), "day", "customer_id") == expected
