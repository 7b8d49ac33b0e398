"""Tests for close jobs covering reruns, partial runs, failures and late-arriving rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.building import (
    list_parquet_files,
    make_ledger_entry,
    build_dataframe,
    to_sorted_tuples,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tillpoints import (
    ClosePlan,
    Inputs,
    Programme,
    Source,
    Warehouse,
    close_days,
    trace_tickets,
)
from tillpoints.check_sql import build_statement
from tillpoints.operators.keys import LINE_KEY
from tillpoints.operators.ledger import require_not_null
from tillpoints.plans import close, late_rows, step_queries
from tillpoints.plans.month_end import close_month_end
from tillpoints.plans.repair import repair_double_loads, repair_fact
from tillpoints.sources.schemas import SchemaError

CHAINS = ["ALPHA", "BETA"]
ALL_DAYS = (20230101, 20241231)


@pytest.fixture
def inputs(spark, odd_folder):
    return Inputs.from_folder(spark, odd_folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def assert_matches_full_close(warehouse, input_folder):
    assert_matches_sql(
        warehouse.ledger.read(), build_statement("ledger_entries"), input_folder
    )
    assert_matches_sql(
        warehouse.fact.read(), build_statement("fact_rows"), input_folder
    )


def test_overlapping_closes_match_full_close(inputs, warehouse, odd_folder):
    close_days(inputs, warehouse, "BETA", *ALL_DAYS)
    close_days(inputs, warehouse, "ALPHA", 20240228, 20240228)
    close_days(inputs, warehouse, CHAINS, 20240229, 20240331)
    assert_matches_full_close(warehouse, odd_folder)


def test_close_works_with_auto_broadcast_disabled(
    inputs, warehouse, odd_folder, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    close_days(inputs, warehouse, CHAINS, *ALL_DAYS)
    assert_matches_full_close(warehouse, odd_folder)


def test_rerun_clears_partition_when_sales_are_removed(inputs, warehouse):
    close_days(inputs, warehouse, "ALPHA", 20240228, 20240229)
    corrected_inputs = inputs.replacing(
        sales_lines=inputs.raw("sales_lines").filter("day <> 20240228")
    )
    close_days(corrected_inputs, warehouse, "ALPHA", 20240228, 20240229)
    for table in (warehouse.ledger, warehouse.fact):
        assert table.days_of(table.read()).chain_days == {("01", 20240229)}


def test_validation_fails_before_any_write(inputs, warehouse, tmp_path):
    with pytest.raises(ValueError, match="unknown chain 'GAMMA'"):
        close_days(inputs, warehouse, "GAMMA", *ALL_DAYS)
    with pytest.raises(ValueError, match="a first and a last day"):
        close_days(inputs, warehouse, "ALPHA", None, 20240301)
    missing_key_inputs = inputs.replacing(
        dim_product=inputs.raw("dim_product").drop("product_key")
    )
    with pytest.raises(SchemaError, match="dim_product"):
        close_days(missing_key_inputs, warehouse, "ALPHA", *ALL_DAYS)
    assert not list(tmp_path.iterdir())


def test_null_points_are_rejected(spark, warehouse):
    df = build_dataframe(
        spark, "ledger_history", [make_ledger_entry(20240101, points_accrued=None)]
    )
    with pytest.raises(Exception, match="points_accrued must not be null"):
        warehouse.ledger.append(require_not_null(df, "points_accrued"))


def test_append_rerun_duplicates_rows_until_repaired(inputs, warehouse, odd_folder):
    scope = Programme().scope()
    close_days(inputs, warehouse, CHAINS, *ALL_DAYS, append=True)
    close_days(inputs, warehouse, "BETA", 20240229, 20240229, append=True)
    close.check_fact_counts(inputs, warehouse, scope)

    repaired = repair_double_loads(warehouse.ledger).filter("load_count > 1").collect()
    assert [row[:3] for row in repaired] == [("02", 20240229, 2)]
    with pytest.raises(RuntimeError, match="differ on 02/20240229$"):
        close.check_fact_counts(inputs, warehouse, scope)
    close.load_fact(inputs, warehouse, scope)
    assert_matches_full_close(warehouse, odd_folder)


def totals_by_day(warehouse):
    totals = Counter()
    for row in warehouse.ledger.read().withColumn("rows", lit(1)).collect():
        for metric in ("rows", "points_accrued", "points_redeemed", "discount_net"):
            totals[row.chain_code, row.day, metric] += row[metric] or 0
    return totals


def test_late_rows_reload_only_affected_days(inputs, warehouse, odd_folder):
    cutoff = datetime(2024, 3, 30, 12)
    close_days(late_rows.as_of(inputs, cutoff), warehouse, CHAINS, *ALL_DAYS)
    before = totals_by_day(warehouse)
    unaffected_files = list_parquet_files(
        f"{warehouse.ledger.path}/chain_code=01/day=20240228"
    )

    report = late_rows.reload_late_days(inputs, warehouse, cutoff).collect()

    after = totals_by_day(warehouse)
    metrics = ("points_accrued", "points_redeemed", "discount_net")
    assert sorted(map(tuple, report)) == [
        (chain, day, before[chain, day, "rows"], after[chain, day, "rows"])
        + tuple(
            after[chain, day, metric] - before[chain, day, metric] for metric in metrics
        )
        for chain in ("01", "02")
        for day in (20240301, 20240324, 20240326)
    ]
    assert before != after
    assert unaffected_files and unaffected_files <= list_parquet_files(
        warehouse.ledger.path
    )
    assert_matches_full_close(warehouse, odd_folder)


def test_close_preserves_stored_day_missing_from_calendar(spark, inputs, warehouse):
    warehouse.ledger.append(
        build_dataframe(
            spark,
            "ledger_history",
            [make_ledger_entry(20240310), make_ledger_entry(20240311)],
        )
    )
    previous_calendar_df = build_dataframe(
        spark, "calendar", [{"day": 20240310}, {"day": 20240311}]
    )
    close.load_fact(
        inputs.replacing(calendar=previous_calendar_df), warehouse, Programme().scope()
    )

    close_days(inputs, warehouse, "ALPHA", 20240309, 20240311)
    assert to_sorted_tuples(warehouse.ledger.read(), "day") == [(20240310,)]
    assert to_sorted_tuples(warehouse.fact.read(), "day_key") == [(20240310,)]


def test_close_reads_each_feed_at_most_twice(spark, inputs, warehouse):
    def with_read_counter(name, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return inputs.raw(name).mapInArrow(count_rows, inputs.raw(name).schema)

    counters = {name: spark.sparkContext.accumulator(0) for name in late_rows.FEEDS}
    instrumented_inputs = inputs.replacing(
        **{name: with_read_counter(name, counter) for name, counter in counters.items()}
    )
    close_days(instrumented_inputs, warehouse, CHAINS, *ALL_DAYS)
    for name, counter in counters.items():
        assert 0 < counter.value <= 2 * inputs.raw(name).count(), name


def test_step_queries_match_close_for_inactive_products(spark, inputs):
    plan = ClosePlan(inputs)

    def collect_line_keys(query, condition="true"):
        return set(to_sorted_tuples(query(spark, plan).filter(condition), *LINE_KEY))

    inactive_df = plan.inactive_products
    assert plan.loyalty_keys.table.join(inactive_df, inactive_df.columns).count()
    assert collect_line_keys(
        step_queries.line_facts, "is_valid = 1"
    ) == collect_line_keys(step_queries.valid_lines)
    promoted_keys = collect_line_keys(
        step_queries.redemption_candidates, "is_promoted = 1"
    )
    assert collect_line_keys(step_queries.promoted_keys) == promoted_keys


def test_scoped_trace_matches_filtered_full_trace(inputs):
    full_trace_df = trace_tickets(inputs, CHAINS, *ALL_DAYS)
    expected_df = full_trace_df.filter("chain_code = '02' AND day = 20240229")
    assert_same_rows(trace_tickets(inputs, "BETA", 20240229, 20240229), expected_df)
    with pytest.raises(ValueError, match="unknown chain"):
        trace_tickets(inputs, "GAMMA", *ALL_DAYS)


def test_catalog_fact_table_is_loaded_and_repaired_in_place(
    spark, inputs, odd_folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), fact=Source("points_fact", "table"))
    close_days(inputs, warehouse, CHAINS, *ALL_DAYS)
    assert not (tmp_path / "fact").exists()
    assert spark.table("points_fact").count() == warehouse.ledger.read().count()

    unaffected_files = list_parquet_files(
        warehouse.fact.path.removeprefix("file:") + "/chain_code=02"
    )
    surplus_rows_sql = "VALUES ('01', 20240228), ('01', 20240101)"
    spark.sql(f"INSERT INTO points_fact (chain_code, day_key) {surplus_rows_sql}")
    for expected_surplus in [(20240101, 1), (20240228, 1)], []:
        drift_df = repair_fact(inputs, warehouse).filter(
            "missing_rows + surplus_rows > 0"
        )
        assert to_sorted_tuples(drift_df, "day_key", "surplus_rows") == expected_surplus
    assert unaffected_files and all(path.exists() for path in unaffected_files)
    assert_matches_full_close(warehouse, odd_folder)


def test_catalog_table_with_wrong_partitioning_is_rejected(spark, tmp_path):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(SchemaError, match="partitioned by"):
        Warehouse(spark, str(tmp_path), fact=Source("someone_elses", "table"))


def test_month_end_close_is_idempotent(spark, inputs, warehouse):
    history = [make_ledger_entry(20231130, points_accrued=10)] * 2 + [
        make_ledger_entry(20240131, points_redeemed=3)
    ]
    warehouse.ledger.append(build_dataframe(spark, "ledger_history", history))
    opening_df = build_dataframe(
        spark, "opening_balances", [{"chain_code": "01", "points": 90}] * 2
    )
    plan = ClosePlan(inputs.replacing(opening_balances=opening_df))

    accounts = to_sorted_tuples(close_month_end(plan, warehouse))
    assert [row[1:3] + row[5:] for row in accounts[:3]] == [
        (202311, 1, "90.000", "10.000", 0, "100.000", "2.63"),
        (202312, 0, "100.000", "0.000", 0, "100.000", "2.63"),
        (202401, 1, "100.000", "0.000", 3, "97.000", "2.55"),
    ]
    files_before = list_parquet_files(warehouse.ledger.path)
    assert to_sorted_tuples(close_month_end(plan, warehouse)) == accounts
    assert list_parquet_files(warehouse.ledger.path) == files_before
    close.check_fact_counts(inputs, warehouse, plan.scope)
