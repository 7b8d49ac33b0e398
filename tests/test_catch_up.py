"""Test that catch-up backfills chains with different lags and that month end skips no chain."""

from __future__ import annotations

import pytest

from tests.building import (
    list_parquet_files,
    make_ledger_entry,
    build_dataframe,
    to_sorted_tuples,
)
from tests.test_close_jobs import assert_matches_full_close
from tillpoints import ClosePlan, Inputs, Programme, Scope, Warehouse
from tillpoints.cli import main
from tillpoints.plans import catch_up
from tillpoints.plans.close import run_close

# Chain 01 is nearly up to date. Chain 02 lags behind and is also missing an earlier day.
ALREADY_CLOSED_DAYS = [("01", day) for day in (20240228, 20240229, 20240301, 20240324)]
ALREADY_CLOSED_DAYS += [("02", 20240229)]
PENDING_DAYS = [
    ("01", 20240326),
    *(("02", day) for day in (20240228, 20240301, 20240324, 20240326)),
]


@pytest.fixture
def plan(spark, odd_folder):
    return ClosePlan(
        Inputs.from_folder(spark, odd_folder), Programme().scope(last_day=20240331)
    )


@pytest.fixture
def warehouse(spark, plan, tmp_path):
    lagging_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    run_close(plan.over(Scope.of(ALREADY_CLOSED_DAYS)), lagging_warehouse)
    return lagging_warehouse


def published_files(warehouse) -> set:
    return list_parquet_files(warehouse.ledger.path) | list_parquet_files(
        warehouse.fact.path
    )


def test_catch_up_closes_only_gaps_and_is_idempotent(plan, warehouse, odd_folder):
    files_before = published_files(warehouse)
    report = catch_up.catch_up(plan, warehouse)
    assert (
        to_sorted_tuples(
            report.filter("status = 'closed' AND fact_rows > 0"), "chain_code", "day"
        )
        == PENDING_DAYS
    )
    assert report.count() == 2 * 32 - len(ALREADY_CLOSED_DAYS)
    assert_matches_full_close(warehouse, odd_folder)

    files_after = published_files(warehouse)
    assert set(to_sorted_tuples(catch_up.catch_up(plan, warehouse), "status")) == {
        ("no_feed",)
    }
    assert files_before < files_after == published_files(warehouse)


def test_catch_up_resumes_run_interrupted_before_fact_load(
    plan, warehouse, odd_folder, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(catch_up, "load_fact", lambda *_: None)
        catch_up.catch_up(plan, warehouse)
    main(
        f"catch-up --inputs {odd_folder} --warehouse {warehouse.folder} --to 20240331".split()
    )
    assert_matches_full_close(warehouse, odd_folder)


def test_cleared_day_is_a_gap_and_empty_ledger_has_no_gaps(spark, plan, tmp_path):
    ledger = Warehouse(spark, str(tmp_path)).ledger
    day_scope = Scope(("01",), 20240229, 20240229)
    assert catch_up.find_gaps(plan, ledger) == {}
    ledger.append(
        build_dataframe(
            spark,
            "ledger_history",
            [make_ledger_entry(20240228), make_ledger_entry(20240229)],
        )
    )
    assert catch_up.find_gaps(plan.over(day_scope), ledger) == {}
    ledger.replace_days(build_dataframe(spark, "ledger_history", []), day_scope)
    assert catch_up.find_gaps(plan.over(day_scope), ledger) == {("01", 20240229): True}


def test_month_end_backfills_lagging_chain(warehouse, odd_folder):
    main(
        f"month-end --inputs {odd_folder} --warehouse {warehouse.folder} --to 20240331".split()
    )
    assert_matches_full_close(warehouse, odd_folder)
