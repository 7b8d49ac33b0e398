"""Tests for reports and quality checks on small synthetic inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import log

import pytest
from pytest import approx

from tests import worked_day
from tests.building import make_ledger_entry, build_dataframe, to_sorted_tuples
from tillpoints import ClosePlan, Inputs, Programme
from tillpoints.catalog import QUERIES
from tillpoints.quality.input_checks import product_coverage
from tillpoints.sources import schemas

DAY = 20240301
DAYS = [int(f"{date(2023, 11, 1) + timedelta(offset):%Y%m%d}") for offset in range(150)]
STORE = {"store_code": "S001", "chain_name": "ALPHA", "legacy_store_code": "0"}


@pytest.fixture(scope="module")
def run(spark):
    """Return a query runner whose default inputs are one store and a calendar without 20240102."""
    defaults = {
        "calendar": [{"day": day} for day in DAYS if day != 20240102],
        "stores": [STORE],
    }
    base_inputs = Inputs(
        spark,
        {
            key: build_dataframe(spark, key, defaults.get(key, []))
            for key in schemas.INPUTS
        },
    )

    def run_query(name, programme=Programme(), **tables):
        inputs = base_inputs.replacing(
            **{key: build_dataframe(spark, key, rows) for key, rows in tables.items()}
        )
        return to_sorted_tuples(
            QUERIES[name](spark, ClosePlan(inputs, programme=programme))
        )

    return run_query


def make_accrual(day, points, customer="C1", **columns):
    return make_ledger_entry(day, customer, points_accrued=points, **columns)


def make_redemption(day, points, customer="C1", **columns):
    return make_ledger_entry(
        day, customer, points_redeemed=points, entry_type="0", **columns
    )


def make_sale(ticket_id="T", **columns):
    defaults = {"customer_id": "C1", "customer_type": 1, "product_code": "P1"}
    return {"day": DAY, "chain_code": "01", "ticket_id": ticket_id} | defaults | columns


def make_scan(**columns):
    ticket = {"day": DAY, "time": "10:00", "register": "1", "ticket_number": "1"}
    return ticket | {"product_code": "P1"} | columns


def test_statements_carry_balance_across_inactive_months_and_year_end(run):
    ledger = [make_accrual(20231105, 10)] * 2 + [
        make_redemption(20240105, 12),
        make_accrual(20240205, 7, None),
    ]
    assert run("monthly_statements", ledger_history=ledger) == [
        ("C1", 202311, "0.000", "10.000", 0, "10.000"),
        ("C1", 202312, "10.000", "0.000", 0, "10.000"),
        ("C1", 202401, "10.000", "0.000", 12, "-2.000"),
        ("C1", 202402, "-2.000", "0.000", 0, "-2.000"),
    ]


def test_liability_rounds_half_away_from_zero_and_carries_forward_non_calendar_days(
    run,
):
    ledger = [
        make_accrual(20231231, 4),
        make_redemption(20240102, 5),
        make_redemption(20240103, 3, None),
    ]
    assert run("points_liability", ledger_history=ledger) == [
        ("01", 20231231, "4.000", 0, "4.000", "0.11"),
        ("01", 20240101, "0.000", 0, "4.000", "0.11"),
        ("01", 20240103, "0.000", 3, "-4.000", "-0.11"),
    ]


def test_chain_settlement_prorates_redemptions_by_points_awarded(run):
    ledger = [
        make_accrual(20231105, 300),
        make_accrual(20231220, 100, chain_code="02"),
        make_accrual(20240105, 900),
    ]
    ledger += [
        make_redemption(20231201, 200, chain_code="02"),
        make_redemption(20231201, 40, "new"),
    ]
    assert run("chain_settlement", ledger_history=ledger) == [
        (202312, "01", "02", 1, "150.000", "3.94"),
        (202312, "02", "02", 1, "50.000", "1.31"),
        (202312, None, "01", 1, "40.000", "1.05"),
    ]


def test_points_aging_consumes_lots_in_fifo_order(run):
    ledger = [
        make_redemption(20240101, 9),
        make_accrual(20240201, 10),
        make_accrual(20240228, 6),
        make_accrual(20240229, -3),
    ]
    assert run("points_aging", ledger_history=[*ledger, make_accrual(20240301, 1)]) == [
        ("C1", 20240228, "6.000", "4.000", 2),
        ("C1", 20240301, "1.000", "1.000", 0),
    ]


def test_zero_balance_ends_overdrawn_period(run):
    ledger = [
        make_redemption(20240101, 5),
        make_redemption(20240120, 2),
        make_accrual(20240201, 7),
        make_redemption(20240202, 1),
    ]
    assert run("overdrawn_spells", ledger_history=ledger) == [
        ("C1", 20240101, 2, "-7.000", 20240201),
        ("C1", 20240202, 1, "-1.000", None),
    ]


def test_rfm_assigns_equal_scores_to_ties(run):
    visits = [("A", 1, 5), ("B", 1, 9), ("C", 1, 4), ("C", 3, 5)]
    ledger = [
        make_ledger_entry(20240100 + day, name, net=net) for name, day, net in visits
    ]
    assert run(
        "customer_rfm", ledger_history=[*ledger, make_redemption(20240110, 1, "A")]
    ) == [
        ("A", 9, 1, "5.00", 1, 1, 1),
        ("B", 9, 1, "9.00", 1, 1, 2),
        ("C", 7, 2, "9.00", 4, 4, 2),
    ]


def test_cohort_retention_includes_inactive_months(run):
    ledger = [
        make_accrual(20231101, 1, "A"),
        make_accrual(20231130, 1, "B"),
        make_redemption(20240105, 1, "A"),
    ]
    assert run("cohort_retention", ledger_history=ledger) == [
        (202311, 0, 2, 2, 0, 1.0),
        (202311, 1, 2, 0, 0, 0.0),
        (202311, 2, 2, 1, 1, 0.5),
    ]


def test_return_matches_largest_ticket_on_latest_prior_day(run):
    lines = [
        ("Z", 20240201, 1),
        ("A", 20240229, 2),
        ("B", 20240229, 3),
        ("same day", DAY, 4),
    ]
    lines += [("R", DAY, -3), ("first", 20240201, -1)]
    sales = [make_sale(ticket, day=day, gross=gross) for ticket, day, gross in lines]
    assert run("return_matching", sales_lines=sales) == [
        (20240201, "first", "C1", "P1", "-1.00", None, None, None),
        (DAY, "R", "C1", "P1", "-3.00", 20240229, "B", "3.00"),
    ]


def test_card_overuse_flags_five_tickets_in_under_60_minutes(run):
    sales = [
        make_sale(f"T-{time}", card_number=card)
        for card, end_time in (("59", "1059"), ("60", "1100"))
        for time in ("1000", "1010", "1020", "1030", end_time, end_time, "1500", "2400")
    ]
    assert run("card_overuse", sales_lines=sales) == [("59", DAY, 5, "1059", 6)]


def test_cashier_outliers_use_leave_one_out_baseline(run):
    points_by_cashier = {"A": [5, 5, 5, 5], "B": [5, 0]}
    scans = [
        make_scan(cashier=cashier, ticket_number=str(number), points_spent=spent)
        for cashier, ticket_points in points_by_cashier.items()
        for number, spent in enumerate(ticket_points)
    ]
    expected = [("0", "A", 4, 4, 0.5, 2.0), ("0", "B", 2, 1, 1.0, None)]
    assert run("cashier_outliers", pos_lines=scans * 2) == expected


def test_cube_distinguishes_null_category_from_subtotal(run):
    ledger = [
        make_accrual(20240105, 2, net=10),
        make_redemption(20240105, 7, net=10, discount_net=1),
    ]
    stores = [STORE | {"region": region} for region in ("south", "north ", None)]
    keys = [(202401, "north"), (202401, None), (None, "north"), (None, None)]
    expected = [
        (n, *keys[n // 2], None, 2, "10.00", "1.000", "2.000", 7) for n in range(8)
    ]
    assert run("loyalty_cube", ledger_history=ledger, stores=stores) == expected


def test_top_redeemed_products_breaks_ties_by_product_code(run):
    ledger = [make_redemption(20240105, 5, product_code=code) for code in "abcdefghijZ"]
    actual = run(
        "top_redeemed_products", ledger_history=[*ledger, make_redemption(20240106, -1)]
    )
    assert [row[2:4] for row in actual] == list(enumerate("Zabcdefghi", start=1))


def test_next_abc_class_starts_at_exactly_80_and_95_percent(run):
    points_by_product = {"a": 80, "b": 15, "c": 5, "returned": -9}
    ledger = [
        make_accrual(20240105, points, product_code=code)
        for code, points in points_by_product.items()
    ]
    assert run("product_abc", ledger_history=ledger) == [
        ("a", "80.000", 1, 0.8, "A"),
        ("b", "15.000", 2, 0.95, "B"),
        ("c", "5.000", 3, 1.0, "C"),
    ]


def test_identified_share_uses_28_day_rolling_window(run):
    daily_sales = [(20240101, 10, 10), (20240128, 30, 0), (20240129, 0, 0)]
    ledger = [
        make_ledger_entry(day, net=net, net_identified=identified)
        for day, net, identified in daily_sales
    ]
    shares = [row[-2:] for row in run("identified_share_trend", ledger_history=ledger)]
    assert shares == [(1.0, 1.0), (0.0, 0.25), (None, 0.0)]


def test_earn_rate_comparison_truncates_points_toward_zero(run):
    sales = [make_sale("A", ticket_total="14.99"), make_sale("B", ticket_total="-7.50")]
    actual = run(
        "earn_rate_comparison", sales_lines=[*sales, make_sale("C", customer_type=3)]
    )
    assert {row[2]: row[3:] for row in actual} == {
        "5.00": (2, 0, 1, "0.03"),
        "7.50": (2, 0, 0, "0.00"),
        "10.00": (2, 1, 1, "0.03"),
        "15.00": (2, 2, 0, "0.00"),
    }


def test_campaign_requires_matching_promotion_and_product(run):
    amounts = {"gross": 12, "net": 10, "margin": 2}
    sales = [
        make_sale(promo_code=code, **amounts)
        for code in ("001", "900", "1A", " ", None)
    ]
    sales.append(make_sale(promo_code="900", product_code=f"{501:018d}", margin=1))
    assert [row[2:] for row in run("promotion_margins", sales_lines=sales)] == [
        ("campaign", 1, 1, "0.00", "0.00", "0.00", "1.00", None),
        ("loyalty", 1, 1, "12.00", "10.00", "0.00", "2.00", 0.2),
        ("none", 1, 1, "24.00", "20.00", "0.00", "4.00", 0.2),
        ("other", 1, 1, "24.00", "20.00", "0.00", "4.00", 0.2),
    ]


def test_missing_control_total_is_estimated_by_zero_intercept_regression(run):
    actual = run(
        "control_total_estimate",
        sales_lines=[
            make_sale(day=DAY + n, promo_code="1", discount=n + 1) for n in range(3)
        ],
        control_sales=[
            {"day_key": DAY + n, "store_key": 1, "loyalty_amount": -3 - n}
            for n in range(2)
        ],
        dim_day=[{"day_key": day} for day in DAYS],
        dim_store=[{"store_key": 1, "chain_key": 1}],
    )
    assert actual[2] == ("01", DAY + 2, "3.00", None, approx(11 / 5), approx(6.6))


def test_elasticity_requires_30_lines_and_5_percent_price_spread(run):
    lines = {"steady spend": [(6, 1), (6, 2)] * 15, "few": [(6, 1)] + [(6, 2)] * 28}
    lines |= {
        "just enough": [("1.05", 3), (1, 3)] * 15,
        "narrow": [("1.04", 3), (1, 3)] * 15,
    }
    sales = [
        make_sale(product_code=p, gross=g, quantity=q)
        for p in lines
        for g, q in lines[p]
    ]
    assert run("price_elasticity", sales_lines=sales) == [
        ("just enough", 30, 0.0, approx(log(3))),
        ("steady spend", 30, approx(-1), approx(log(6))),
    ]


WORKED_DAY_EXPECTED = {
    "control_total_bridge": [
        ("30.00", "24.00", 4, "23.750", "6.250", "0.000", "allocated")
    ],
    "discount_outcomes": [
        ("campaign", 1, "5.90"),
        ("published", 3, "21.52"),
        ("store_cannot_redeem", 1, "1.18"),
    ],
    "store_control_variance": [
        ("S001", "20.00", "18.750", "-1.250"),
        ("S002", "10.00", "5.000", "-5.000"),
    ],
    "points_leakage": [(6, 22, "19.000", "3.000", 1, 0)],
    "feed_gaps": [
        ("S001", 3, 3, 0, "partial"),
        ("S002", 2, 1, 0, "partial"),
        ("S004", 0, 1, 0, "no_till"),
    ],
    "ticket_trace": [
        ("S001-20200401-001-0001-0930", 2, 2, 2, 2, 2, 2, "13.000", 600, "18.750"),
        ("S001-20200401-001-0003-1100", 2, 1, 1, 0, 1, 0, "0.000", 0, "0.000"),
        ("S001-20200401-001-0005-1300", 1, 0, 1, 0, 1, 0, "-1.000", 0, "0.000"),
        ("S001-20200401-001-0006-1400", 1, 0, 1, 0, 1, 0, "0.000", 0, "0.000"),
        ("S002-20200401-002-0002-1015", 3, 1, 1, 1, 1, 0, "3.000", 0, "0.000"),
        ("S002-20200401-002-0007-1500", 1, 1, 1, 1, 1, 1, "3.000", 0, "5.000"),
        ("S004-20200401-001-0004-1200", 1, 0, 1, 0, 1, 0, "1.000", 0, "0.000"),
    ],
}


@pytest.mark.parametrize("name", WORKED_DAY_EXPECTED)
def test_worked_day_reports_match_expected_values(run, name):
    actual = run(name, worked_day.PROGRAMME, **worked_day.build_tables())
    assert [row[2:] for row in actual] == WORKED_DAY_EXPECTED[name]


def test_padded_dimension_code_is_not_reported_as_unmatched(run):
    ledger = [
        make_accrual(20240101, 2, store_code="S001 "),
        make_redemption(20240105, 3),
    ]
    actual = run(
        "fact_key_gaps", ledger_history=ledger, dim_store=[STORE | {"store_key": 1}]
    )
    assert actual == [("product_code", "P1", 2, "2.000", 3, 20240105)]


def test_till_points_variance_compares_printed_and_calculated_points(run):
    sales = [
        make_sale(f"S001-{DAY}-1-{number}-1000", ticket_total=15) for number in range(4)
    ]
    scans = [
        make_scan(ticket_number=str(number), points_ticket=number)
        for number in (1, 2, 3)
    ]
    assert [
        row[3:]
        for row in run("till_points_variance", sales_lines=sales, pos_lines=scans)
    ] == [
        (2, None, None, "no_till"),
        (2, 1, -1, "under"),
        (2, 2, 0, "equal"),
        (2, 3, 1, "over"),
    ]


def test_point_conflicts_ignore_exact_duplicates(run):
    scans = [make_scan(points_spent=spent) for spent in (30, 20, None)]
    scans.append(make_scan(product_code="P2", points_spent=9))
    actual = run("pos_point_conflicts", pos_lines=scans * 2)
    assert [row[3:] for row in actual] == [("P1", 3, 30, 20)]


def test_clock_drift_match_breaks_ties_by_earlier_scan(run):
    times = {
        "1": ("1000", "09:58", "10:02"),
        "2": ("1000", "10:05"),
        "3": ("1000", "10:06"),
    }
    times |= {"4": ("2359", "00:01"), "5": ("1000", "10:00", "10:01")}
    sales = [
        make_sale(f"S001-{DAY}-1-{number}-{sale_time}")
        for number, (sale_time, *_) in times.items()
    ]
    scans = [
        make_scan(ticket_number=key, time=time)
        for key in times
        for time in times[key][1:]
    ]
    actual = run("clock_drift_matches", sales_lines=sales, pos_lines=scans)
    assert [row[3:] for row in actual] == [
        (f"S001-{DAY}-1-1-0958", -2),
        (f"S001-{DAY}-1-2-1005", 5),
    ]


def test_duplicate_key_check_ignores_padding_and_is_case_sensitive(run):
    products = [{"product_code": code} for code in ("a", "a ", "A", None)]
    assert run("dimension_key_check", products=products) == [
        ("products", "product_code", "a", "repeated", 2),
        ("products", "product_code", None, "missing", 1),
    ]


def test_ticket_total_check_reports_first_failed_rule(run):
    totals = {
        "sound": (4, None),
        "cent": ("4.01", "4.01"),
        "two": (4, 5),
        "none": (None, None),
    }
    sales = [
        make_sale(name, gross=2, ticket_total=total)
        for name in totals
        for total in totals[name]
    ]
    assert [row[2:] for row in run("ticket_total_check", sales_lines=sales)] == [
        ("cent", 2, "4.00", "4.01", "4.01", "sum_differs"),
        ("none", 2, "4.00", None, None, "no_total"),
        ("two", 2, "4.00", "4.00", "5.00", "several_totals"),
    ]


def test_store_mapping_coverage_classifies_each_pos_store_code(run):
    legacy_codes = {"S001": "0", "S002": "TH2", "S003": "TH2", "X001": "I02"}
    stores = [
        STORE | {"store_code": new, "legacy_store_code": old}
        for new, old in legacy_codes.items()
    ]
    scans = [
        make_scan(legacy_store_code=code, points_spent=2)
        for code in ("W1", "w1", "I01", None)
    ]
    assert run("store_mapping_coverage", pos_lines=scans, stores=stores * 2) == [
        ("I01", "I02", 0, "excluded", 1, 2),
        ("W1", "TH2", 2, "shared", 1, 2),
        ("w1", "w1", 0, "unknown", 1, 2),
        (None, "0", 1, "mapped", 1, 2),
    ]


def test_one_late_row_in_100_does_not_affect_p99_latency(run):
    on_time = datetime(2024, 3, 2, 23, 59)
    late = datetime(2024, 3, 3)
    sales = [make_sale(loaded_at=time) for time in [on_time] * 99 + [late, None]]
    scans = [make_scan(loaded_at=time) for time in [on_time] * 98 + [late]]
    expected = [("pos", DAY, 99, 0, 1, 2, 2), ("sales", DAY, 101, 1, 1, 1, 2)]
    assert run("feed_arrival_report", sales_lines=sales, pos_lines=scans) == expected


def test_unknown_chain_name_falls_back_to_default_chain(run):
    actual = run(
        "store_chain_check",
        stores=[STORE, STORE, STORE | {"chain_name": "alpha"}],
        sales_lines=[
            make_sale(store_code="S001", chain_code=code, gross=2)
            for code in ("01 ", None)
        ],
        dim_store=[{"store_code": "S001 ", "chain_key": 2}],
    )
    assert actual == [
        ("S001", "ALPHA", "01", 1, 0, 2, 1, "2.00", 1),
        ("S001", "alpha", "02", 2, 1, 2, 2, "4.00", 0),
    ]


def test_duplicate_products_do_not_inflate_coverage_counts(spark):
    sales_df = build_dataframe(
        spark,
        "sales_lines",
        [make_sale(product_code=code) for code in ("P1", "x", "", None)],
    )
    products_df = build_dataframe(
        spark, "products", [{"product_code": code} for code in ("P1", "P1", None)]
    )
    coverage_df = product_coverage(
        sales_df, products_df, build_dataframe(spark, "calendar", [{"day": DAY}])
    )
    assert to_sorted_tuples(coverage_df) == [("01", DAY, 4, 1, 1, 1, None)]
