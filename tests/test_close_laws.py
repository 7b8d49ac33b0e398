"""Tests for invariants that every close must satisfy, using dirty input data."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from tests import odd_inputs
from tests.building import write_inputs
from tests.comparing import assert_same_rows
from tillpoints import ClosePlan, Inputs
from tillpoints.operators import diagnostics
from tillpoints.operators.keys import CHAIN_DAY_KEY, TICKET_KEY


@pytest.fixture(scope="module")
def plan(spark, odd_folder):
    return ClosePlan.from_folder(spark, odd_folder)


def test_allocated_discounts_sum_to_control_total_within_rounding(plan):
    daily_totals = (
        plan.allocated_lines.filter("basis <> 0 AND control_total IS NOT NULL")
        .groupBy(*CHAIN_DAY_KEY, "basis", "control_total")
        .agg(count("*").alias("lines"), F.sum("allocated_discount").alias("allocated"))
        .collect()
    )
    assert daily_totals
    for row in daily_totals:
        scale = abs(row.control_total / row.basis)
        tolerance = Decimal("0.0005") * row.lines + Decimal("0.005") * scale
        assert abs(row.allocated - row.control_total) <= tolerance


@pytest.mark.parametrize("fault", ["basis = 0", "control_total IS NULL"])
def test_unallocatable_day_keeps_lines_with_zero_allocation(plan, fault):
    lines = plan.allocated_lines.filter(fault).collect()
    assert {line.allocated_discount for line in lines} == {0}


def test_line_points_sum_to_ticket_points_for_complete_tickets(plan):
    complete_tickets = (
        plan.ticket_lines.groupBy(TICKET_KEY)
        .agg(collect_set("ticket_total").alias("totals"))
        .filter("size(totals) = 1")
        .join(
            diagnostics.ticket_summary(plan.enriched_lines, plan.programme), TICKET_KEY
        )
        .filter("gross = totals[0] AND ticket_points <> 0")
        .collect()
    )
    assert complete_tickets and all(
        ticket.points_earned == ticket.ticket_points for ticket in complete_tickets
    )


def test_requiring_till_evidence_drops_only_zero_point_entries(plan):
    strict_plan = ClosePlan(
        plan.inputs, programme=replace(plan.programme, require_till_evidence=True)
    )
    default_entries, strict_entries = (
        set(p.redemption.drop("discount_net").collect()) for p in (plan, strict_plan)
    )
    assert strict_entries < default_entries
    assert {entry.points_redeemed for entry in default_entries - strict_entries} == {0}


def test_ledger_ignores_row_order_padding_and_duplicate_scans(spark, plan, tmp_path):
    def pad_strings(row):
        return {
            key: value + " " if isinstance(value, str) else value
            for key, value in row.items()
        }

    tables = {
        name: [*map(pad_strings, rows[::-1])]
        for name, rows in odd_inputs.generate_tables(seed=1).items()
    }
    for name in ("pos_lines", "products", "stores"):
        tables[name] *= 2
    modified_inputs = Inputs.from_folder(spark, write_inputs(tmp_path, **tables))
    assert_same_rows(ClosePlan(modified_inputs).ledger, plan.ledger)
