"""Tests for reports with no reference SQL, checked against a Python replay or exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from datetime import datetime
from itertools import combinations
from math import sqrt
from random import Random

import pytest
from pyspark.sql.functions import rand

from tests.building import make_ledger_entry, build_dataframe, to_sorted_tuples
from tests.comparing import assert_same_rows
from tillpoints import Inputs, Programme
from tillpoints.analytics import oversight, points, sketches
from tillpoints.analytics.breakage import breakage_curve


def day_to_ordinal(day: int) -> int:
    return datetime.strptime(str(day), "%Y%m%d").toordinal()


def replay_lots(changes: dict[int, int], last_date: int, lifetime: int) -> tuple:
    lots, used, expired, uncovered = deque(), 0, 0, 0
    for date, change in [*sorted(changes.items()), (last_date, 0)]:
        while lots and date - lots[0][0] >= lifetime:
            expired += lots.popleft()[1]
        if change > 0:
            lots.append((date, change))
        while change < 0 and lots:
            accrual_date, balance = lots.popleft()
            consumed = min(balance, -change)
            used, change = used + consumed, change + consumed
            if consumed < balance:
                lots.appendleft((accrual_date, balance - consumed))
        uncovered += max(-change, 0)
    points_in = sum(change for change in changes.values() if change > 0)
    return points_in, used, expired, uncovered, sum(balance for _, balance in lots)


@pytest.mark.parametrize("lifetime", [90, 30, 3])
def test_points_expiry_matches_fifo_replay(spark, odd_folder, lifetime):
    ledger_df = Inputs.from_folder(spark, odd_folder).raw("ledger_history")
    changes = defaultdict(Counter)
    entries = set(ledger_df.collect())
    for row in entries:
        change = row.points_accrued - (row.points_redeemed or 0)
        changes[row.customer_id][day_to_ordinal(row.day)] += change
    del changes[None]
    last_date = max(day_to_ordinal(row.day) for row in entries)
    expected = {
        member: replay_lots(daily_changes, last_date, lifetime)
        for member, daily_changes in changes.items()
    }
    assert {
        row[0]: row[1:] for row in points.points_expiry(ledger_df, lifetime).collect()
    } == expected


def test_breakage_curve_matches_worked_example(spark):
    # Member A overspends before earning, and again once both lots are consumed. Member B's points
    # are only one day old when the ledger ends, so they do not contribute to later ages.
    member_a_changes = {1: -7, 2: 10, 3: 10, 4: -15, 5: -50, 6: 20}
    entries = [
        make_ledger_entry(20240100 + day, "A", points_accrued=change)
        for day, change in member_a_changes.items()
    ]
    entries += [make_ledger_entry(20240105, "B", points_accrued=30)] * 2 + [
        make_ledger_entry(20240101, None)
    ]
    assert to_sorted_tuples(
        breakage_curve(build_dataframe(spark, "ledger_history", entries))
    ) == [
        (0, "70.000", "0.000", 1),
        (1, "50.000", "5.000", 0.9),
        (2, "15.000", "15.000", 0),
    ]


def test_lot_expires_after_90_days(spark):
    entries = [
        make_ledger_entry(20240101, member, points_accrued=10)
        for member in ("early", "late")
    ]
    entries += [make_ledger_entry(20240330, "early", points_redeemed=4)]
    entries += [make_ledger_entry(20240331, "late", points_redeemed=4)]
    assert to_sorted_tuples(
        points.points_expiry(build_dataframe(spark, "ledger_history", entries))
    ) == [
        ("early", "10.000", "4.000", "6.000", "0.000", "0.000"),
        ("late", "10.000", "0.000", "10.000", "4.000", "0.000"),
    ]


@pytest.fixture(scope="module")
def visits(spark):
    """Return enough visits to saturate the sketches, plus a store-day of blank or null IDs."""
    visits_df = spark.range(250_000).selectExpr(
        "'01' AS chain_code",
        "array(20240131, 20240201, 20240227, 20240228)[int(id % 4)] AS day",
        "concat('S', id % 3) AS store_code",
        "string(pmod(hash(id), 150000)) AS customer_id",
    )
    edge_case_entries = [
        make_ledger_entry(20240301, member, store_code="odd")
        for member in ("", " ", "", None)
    ]
    return visits_df.union(
        build_dataframe(spark, "ledger_history", edge_case_entries).select(
            visits_df.columns
        )
    )


def group_members_by(visits_df, column):
    return (
        visits_df.toPandas().dropna().groupby(column)["customer_id"].agg(set).to_dict()
    )


def test_member_reach_is_within_five_percent(visits):
    members = group_members_by(visits, "day")
    estimates = sketches.member_reach(sketches.daily_member_sketches(visits)).collect()
    assert len(estimates) == len(members)
    for _, day, daily_reach, reach_28d in estimates:
        window_members = [
            ids
            for visit_day, ids in members.items()
            if 0 <= day_to_ordinal(day) - day_to_ordinal(visit_day) < 28
        ]
        assert daily_reach == pytest.approx(len(members[day]), rel=0.05)
        assert reach_28d == pytest.approx(len(set().union(*window_members)), rel=0.05)


def test_store_overlap_is_within_five_percent(visits):
    members = group_members_by(visits, "store_code")
    estimates = to_sorted_tuples(sketches.store_overlap(visits))
    assert [row[:2] for row in estimates] == list(combinations(sorted(members), 2))
    for store_a, store_b, union_size, intersection_size in estimates:
        exact_union_size = len(members[store_a] | members[store_b])
        assert union_size == pytest.approx(exact_union_size, rel=0.05)
        assert intersection_size == pytest.approx(
            len(members[store_a] & members[store_b]), abs=0.05 * exact_union_size
        )


def test_store_pairs_are_distributed_across_all_partitions(spark):
    ledger_df = build_dataframe(
        spark,
        "ledger_history",
        [make_ledger_entry(20240101, store_code=str(n)) for n in range(20)],
    )
    pairs = (
        sketches.store_overlap(ledger_df)
        .selectExpr("spark_partition_id() AS task", "*")
        .collect()
    )
    assert len(pairs) == 190 and len({row.task for row in pairs}) == 8


def test_ticket_quantiles_are_within_rank_error_tolerance(spark):
    totals = Random(0).sample(range(-(10**4), 10**9), 30_000)
    base_line = {"day": 20240301, "store_code": "S001", "customer_type": 1}
    lines = [
        base_line | {"ticket_id": str(number), "ticket_total": amount}
        for number, cents in enumerate(totals)
        for amount in (cents / 100, (cents - 1) / 100, None)
    ]
    (actual,) = sketches.ticket_quantiles(
        build_dataframe(spark, "sales_lines", lines), Programme()
    ).collect()
    assert actual.ticket_count == len(totals)
    for quantile, value in (0.5, actual.p50), (0.9, actual.p90), (0.99, actual.p99):
        assert sorted(totals).index(value * 100) == pytest.approx(
            quantile * len(totals), abs=300
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_counts = {"bag": 60_000, "just_in": 1_000, "just_out": 799}
    codes = [
        *Counter(product_counts).elements(),
        *map(str, range(200_000 - sum(product_counts.values()))),
    ]
    lines = [
        {"chain_code": "01", "product_code": code}
        for code in [*codes, *["", None] * 5_000]
    ]
    actual = to_sorted_tuples(
        sketches.heavy_products(build_dataframe(spark, "sales_lines", lines))
    )
    assert actual == [
        ("01", code, pytest.approx(product_counts[code], abs=200), 200_000)
        for code in ("bag", "just_in")
    ]


def test_audit_sample_is_unbiased_and_deterministic(spark):
    redemption = {"entry_type": "0", "points_redeemed": 7}
    entries = [
        make_ledger_entry(
            20240101,
            store_code=f"S{store}",
            ticket_id=f"T{ticket:02d}",
            **redemption,
            net=net,
        )
        for store in range(200)
        for ticket in range(20 if store else 3)
        for net in (1, 1, None)
    ]
    ledger_df = build_dataframe(spark, "ledger_history", entries)
    sample_df = oversight.audit_sample(ledger_df)
    assert Counter(row[3:] for row in sample_df.collect()) == {
        (14, 20, 4.0): 995,
        (14, 3, 1.0): 3,
    }
    first_half_count = sample_df.where(
        "stratum_tickets = 20 AND ticket_id < 'T10'"
    ).count()
    assert first_half_count == pytest.approx(995 / 2, abs=4 * sqrt(995 / 4 * 15 / 19))
    assert_same_rows(oversight.audit_sample(ledger_df.orderBy(rand(1))), sample_df)
    assert to_sorted_tuples(
        oversight.audit_sample(ledger_df, seed=1)
    ) != to_sorted_tuples(sample_df)
