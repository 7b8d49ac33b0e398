"""Tests for query shuffle volume when no table is small enough to broadcast."""

from __future__ import annotations

import math
import re
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from tests.building import make_ledger_entry, write_inputs
from tests.comparing import assert_matches_sql
from tests.event_log import recorded
from tests.test_key_sets import NO_BROADCAST
from tests.test_plan_shapes import get_physical_plan
from tillpoints import Inputs
from tillpoints.catalog import QUERIES
from tillpoints.check_sql import build_statement
from tillpoints.operators.key_sets import BLOOM_FILTER_MAX_BYTES_SETTING
from tillpoints.plans.repair import infer_load_counts

DAY, EARLIER_DAY = 20240301, 20240131
PRODUCTS = [f"P{number}" for number in range(10)]
LINES = list(product(range(500), PRODUCTS))
TASK_BYTES = 256
SMALL_TASKS = {"spark.tillpoints.feedBytesPerTask": str(TASK_BYTES)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one day of synthetic ten-line tickets, plus one earlier ledger entry per line."""
    sales, scans, history = [], [], []
    for number, code in LINES:
        line = {
            "day": DAY,
            "product_code": code,
            "promo_code": "0" if number else "1",
            "gross": 3,
        }
        line |= {"discount": 1, "loaded_at": datetime(2024, 3, 1, 12)}
        sale = {
            "chain_code": "01",
            "store_code": "S001",
            "customer_id": "C1",
            "customer_type": 1,
        }
        ticket = {"ticket_id": f"S001-{DAY}-001-{number}-0930", "ticket_total": 30}
        sales.append(line | sale | ticket | {"net": PRODUCTS.index(code)})
        pos_fields = {"legacy_store_code": "L01", "register": "001", "time": "09:30"}
        scans.append(line | pos_fields | {"ticket_number": str(number)})
        history.append(
            make_ledger_entry(EARLIER_DAY, ticket_id=f"T{number}", product_code=code)
        )
    return write_inputs(
        tmp_path_factory.mktemp("tickets"),
        sales_lines=sales,
        pos_lines=scans,
        ledger_history=history,
        products=[{"product_code": code} for code in PRODUCTS[1:]],
        stores=[
            {"store_code": "S001", "chain_name": "ALPHA", "legacy_store_code": "L01"}
        ],
        calendar=[{"day": EARLIER_DAY}, {"day": DAY}],
    )


# A close job shuffles each feed and the ledger once, and the fact table twice.
@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("late_rows_reload", 5),
        ("month_end_close", 9),
        ("loyalty_day_close", 5),
        ("close_restart", 5),
        ("close_catch_up", 8),
        ("ticket_trace", 2),
        ("audit_totals", 2),
        ("late_scan_updates", 2),
        ("ticket_points", 1),
        ("ticket_rollup", 2),
        ("stream_accrual_refresh", 3),
        ("ticket_summary", 2),
        ("ledger_append", 3),
        ("redeemed_product_flag", 1),
        ("ticket_lines", 1),
        ("backfill_signoff", 10),
    ],
)
def test_shuffle_volume_stays_within_budget(spark, folder, configure, name, shuffles):
    configure(NO_BROADCAST)
    with recorded(spark) as metrics:
        QUERIES[name](spark, folder).toArrow()
    rows_shuffled = sum(stage.rows_shuffled for stage in metrics.stages.values())
    assert 0 < rows_shuffled / len(LINES) < shuffles + 0.5


def test_bloom_filter_false_positives_do_not_affect_ledger(
    spark, odd_folder, configure
):
    configure(NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "64"})
    ledger_df = QUERIES["loyalty_day_close"](spark, odd_folder)
    assert_matches_sql(ledger_df, build_statement("loyalty_day_close"), odd_folder)


def assert_grouped_in_small_tasks(df, input_file: Path) -> None:
    """Assert that the input is shuffled into one partition per `TASK_BYTES` before aggregation."""
    num_partitions = math.ceil(input_file.stat().st_size / TASK_BYTES)
    _, shuffle, child_plan = get_physical_plan(df).partition(
        f", {num_partitions}), REPARTITION_BY_NUM"
    )
    assert shuffle and not re.search("Aggregate", child_plan.partition("FileScan")[0])


def test_sales_aggregation_uses_fixed_size_partitions(spark, folder, configure):
    configure(SMALL_TASKS)
    lines_df = QUERIES["ticket_lines"](spark, folder)
    assert_grouped_in_small_tasks(lines_df, Path(folder, "sales_lines.parquet"))
    assert_matches_sql(lines_df, build_statement("ticket_lines"), folder)


def test_load_count_inference_uses_fixed_size_partitions(spark, folder, configure):
    configure(SMALL_TASKS)
    counts_df = infer_load_counts(
        Inputs.from_folder(spark, folder).raw("ledger_history")
    )
    assert_grouped_in_small_tasks(counts_df, Path(folder, "ledger_history.parquet"))
    assert counts_df.select("load_count", "rows_before").collect() == [(1, len(LINES))]


def test_conflict_detection_uses_fixed_size_partitions(spark, odd_folder, configure):
    configure(SMALL_TASKS)
    conflicts_df = QUERIES["pos_point_conflicts"](spark, odd_folder)
    assert_grouped_in_small_tasks(conflicts_df, Path(odd_folder, "pos_lines.parquet"))
    assert_matches_sql(conflicts_df, build_statement("pos_point_conflicts"), odd_folder)
