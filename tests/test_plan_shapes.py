"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest

from tillpoints import ClosePlan, Inputs, Programme, Scope, Source, Warehouse
from tillpoints.catalog import QUERIES


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def inputs(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Inputs.from_folder(spark, str(data_root / "sf0.001"))


def find_table_scans(df, table):
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if re.search(f"Scan.*{table}", line)
    ]
    assert scans
    return scans


def test_pushes_down_day_range_and_prunes_columns(inputs):
    plan = ClosePlan(inputs, Programme().scope("ALPHA", 20240301, 20240302))
    for scan in find_table_scans(plan.accrual, "sales_lines") + find_table_scans(
        plan.snapshot, "pos_lines"
    ):
        assert "GreaterThanOrEqual(day,20240301), LessThanOrEqual(day,20240302)" in scan
        assert not re.search("margin|quantity|cashier|loaded_at", scan)


def test_pushes_down_chain_and_campaign_filters(inputs):
    plan = ClosePlan(inputs, Programme().scope("ALPHA"))
    for scan in find_table_scans(plan.accrual, "sales_lines"):
        assert "StringStartsWith(chain_code,01)" in scan.partition("PushedFilters")[2]
    (scan,) = find_table_scans(plan.campaign_discounts, "sales_lines")
    assert "StringStartsWith(promo_code,900)" in scan.partition("PushedFilters")[2]


def test_prunes_feed_partitions_by_chain_and_day(inputs, tmp_path):
    feed_df = inputs.raw("sales_lines").filter("day IN (20240301, 20240302)")
    feed_df.write.partitionBy("chain_code", "day").parquet(f"{tmp_path}/sales_lines")
    partitioned_inputs = inputs.replacing(sales_lines=Source(f"{tmp_path}/sales_lines"))
    scope = Programme().scope("ALPHA", 20240301, 20240301)
    sales_df = ClosePlan(partitioned_inputs, scope).sales
    (scan,) = find_table_scans(sales_df, "sales_lines")
    assert re.search(r"PartitionFilters: \[[^\]]*chain_code[^\]]*>= 20240301", scan)
    assert sales_df.count() == ClosePlan(inputs, scope).sales.count() > 0


def test_ledger_read_lists_only_requested_partitions(spark, inputs, tmp_path):
    ledger = Warehouse(spark, str(tmp_path)).ledger
    ledger.append(
        inputs.raw("ledger_history").filter("day BETWEEN 20231220 AND 20231225")
    )
    (file,) = ledger.read_days(Scope(("02",), 20231223, 20231223)).inputFiles()
    assert "/chain_code=02/day=20231223/" in file


@pytest.mark.parametrize(
    "name",
    [
        "enriched_lines",
        "reconciliation_flags",
        "ticket_rollup",
        "clock_drift_matches",
        "monthly_statements",
        "points_liability",
        "points_expiry",
        "product_abc",
        "customer_rfm",
        "card_overuse",
        "return_matching",
        "basket_pairs",
        "approx_store_overlap",
        "points_forecast",
    ],
)
def test_no_cross_join_python_udf_or_single_partition_window(spark, odd_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"(Window|Sort) .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", ["top_redeemed_products", "redemption_audit_sample"])
def test_applies_top_n_limit_before_shuffle(spark, odd_folder, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, odd_folder)),
    )
