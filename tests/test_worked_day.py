"""Tests for the daily close on a small one-day dataset with hand-calculated expected values."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import count, split

from tests import worked_day
from tests.building import to_sorted_tuples, write_inputs
from tests.worked_day import DAY, PROGRAMME
from tillpoints import ClosePlan, Inputs, Warehouse, close_days
from tillpoints.operators import diagnostics, reconcile


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("worked"), **worked_day.build_tables()
    )
    return ClosePlan(Inputs.from_folder(spark, input_dir), programme=PROGRAMME)


def collect_by_line(df, *columns):
    with_ticket_df = df.withColumn("ticket", split("ticket_id", "-")[3].cast("int"))
    return to_sorted_tuples(with_ticket_df, "ticket", "product_code", *columns)


def test_snapshot(plan):
    expected = [(1, "P1", 1), (1, "P2", 1), (2, "PM", 1), (3, "P1", 0), (7, "P3", 0)]
    assert collect_by_line(plan.snapshot, "has_evidence") == expected


def test_reconciliation(plan):
    flags = ["is_campaign", "is_loyalty_promo", "in_sales", "in_pos"]
    candidates_df = reconcile.filter_redemption_candidates(plan.key_flags)
    assert collect_by_line(
        candidates_df, *flags, "pos_no_evidence", "other_concept"
    ) == [
        (1, "P1", 0, 1, 1, 1, 0, 0),
        (1, "P2", 0, 1, 1, 1, 0, 0),
        (2, "PM", 1, 1, 1, 1, 0, 0),
        (3, "P1", 0, 0, 1, 1, 1, 1),
        (4, "P1", 0, 1, 1, 0, 0, 0),
        (7, "P3", 0, 1, 1, 1, 1, 0),
    ]


def test_accrual(plan):
    assert collect_by_line(plan.accrual, "net", "net_identified", "points_accrued") == [
        (1, "P1", "50.00", "50.00", "7.670"),
        (1, "P2", "41.00", "41.00", "5.330"),
        (2, "PM", "20.00", "20.00", "3.000"),
        (3, "P1", "20.00", "0.00", "0.000"),
        (4, "P1", "10.00", "10.00", "1.000"),
        (5, "P1", "-10.00", "-10.00", "-1.000"),
        (6, "P2", "0.00", "0.00", "0.000"),
        (7, "P3", "20.00", "20.00", "3.000"),
    ]


def test_campaign_line_is_allocated_discount_but_not_published(plan):
    assert to_sorted_tuples(plan.day_totals) == [("01", DAY, 4, "24.00", "30.00")]
    assert collect_by_line(
        plan.allocated_lines, "statutory_net", "allocated_discount"
    ) == [
        (1, "P1", "10.000", "12.500"),
        (1, "P2", "5.000", "6.250"),
        (2, "PM", "5.000", "6.250"),
        (7, "P3", "4.000", "5.000"),
    ]
    assert collect_by_line(
        plan.redemption, "discount_gross", "discount_net", "points_redeemed"
    ) == [
        (1, "P1", "11.80", "12.500", 400),
        (1, "P2", "5.00", "6.250", 200),
        (7, "P3", "4.72", "5.000", 0),
    ]


def test_requiring_till_evidence_allocates_total_across_fewer_lines(plan):
    strict_plan = ClosePlan(
        plan.inputs, programme=replace(PROGRAMME, require_till_evidence=True)
    )
    assert collect_by_line(strict_plan.redemption, "discount_net") == [
        (1, "P1", "15.000"),
        (1, "P2", "7.500"),
    ]


def test_diagnostics(plan):
    net_discounts_df = diagnostics.net_discounts(
        plan.ticket_lines, plan.campaign_discounts, PROGRAMME
    )
    assert collect_by_line(net_discounts_df, "tax_share", "loyalty_net_effective")[
        0
    ] == (1, "P1", "0.153", "9.995")
    points_value_df = diagnostics.points_value(plan.enriched_lines, PROGRAMME)
    assert collect_by_line(points_value_df, "points_value")[0] == (1, "P1", "10.500")
    assert diagnostics.ticket_rollup(plan.enriched_lines, PROGRAMME).count() == 8
    assert diagnostics.ticket_summary(plan.enriched_lines, PROGRAMME).count() == 7


def test_close_publishes_tables_and_returns_audit_totals(spark, plan, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    audit_df = close_days(
        plan.inputs, warehouse, "ALPHA", DAY, DAY, programme=PROGRAMME
    )
    redeemed = (600, "21.52", "23.750")
    accrued = ("131.00", "151.00", "19.000")
    assert to_sorted_tuples(audit_df) == [("01", 35, 8, *redeemed, *accrued, 0, 0)]
    tables = (
        warehouse.snapshot,
        warehouse.accrual,
        warehouse.redemption,
        warehouse.ledger,
    )
    assert [table.read().count() for table in tables] == [5, 8, 3, 11]
    assert warehouse.fact.read().agg(count("*"), count("product_key")).first() == (
        11,
        9,
    )
