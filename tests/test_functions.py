"""Tests for exact decimal arithmetic and for parsing dates, times and codes."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, unix_seconds

from tillpoints.functions import days, rules
from tillpoints.functions.money import rounded_ratio, sum_of_ratios
from tillpoints.programme import DEFAULT_PROGRAMME
from tillpoints.session import create_literal_df

cents = st.one_of(st.integers(-16, 16), st.integers(-(10**12), 10**12))
ratios = st.lists(
    st.tuples(cents, st.one_of(cents, st.sampled_from([2000, 6000]))), min_size=1
)


def round_to_thousandths(value: Fraction) -> Decimal:
    thousandths = int(abs(value) * 1000 + Fraction(1, 2))
    return Decimal(thousandths if value > 0 else -thousandths) / 1000


def build_amounts_df(spark, pairs):
    rows = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in pairs
    ]
    return create_literal_df(spark, rows, "top decimal(18,2), bottom decimal(18,2)")


def assert_maps(spark, column_ddl, expression, expected):
    df = create_literal_df(spark, zip(expected), column_ddl).select("*", expression)
    assert dict(df.collect()) == expected


@settings(max_examples=25, deadline=None, database=None)
@given(ratios)
@example([(1, 2000), (-1, 2000), (1, -2000), (10**12 - 1, 2 * 10**15), (5, 0)])
def test_ratio_rounds_once_half_away_from_zero(spark, pairs):
    actual = (
        build_amounts_df(spark, pairs)
        .select(rounded_ratio(col("top"), col("bottom")))
        .collect()
    )
    expected = [
        round_to_thousandths(Fraction(numerator, denominator)) if denominator else None
        for numerator, denominator in pairs
    ]
    assert [row[0] for row in actual] == expected


@settings(max_examples=25, deadline=None, database=None)
@given(ratios)
@example([(1, 3000), (1, 6000)])
@example([(-1, 6000)] * 3)
@example([(1, 30000)] * 15)
@example([(5, 0)])
def test_ratios_are_summed_before_rounding(spark, pairs):
    actual = (
        build_amounts_df(spark, pairs)
        .agg(sum_of_ratios(col("top"), col("bottom")))
        .first()[0]
    )
    exact_ratios = [
        Fraction(numerator, denominator)
        for numerator, denominator in pairs
        if denominator
    ]
    assert actual == (round_to_thousandths(sum(exact_ratios)) if exact_ratios else None)


def test_ticket_points_truncate_toward_zero(spark):
    totals = {
        "7.49": 0,
        "7.50": 1,
        "14.99": 1,
        "-7.49": 0,
        "-14.99": -1,
        "19265914.55": 2568788,
    }
    expected = {Decimal(total): points for total, points in totals.items()} | {
        None: None
    }
    points = rules.calculate_earned_points(col("total"), DEFAULT_PROGRAMME)
    assert_maps(spark, "total decimal(18,2)", points, expected)


def test_earning_rate_supports_sub_cent_precision(spark):
    programme = replace(DEFAULT_PROGRAMME, amount_per_point=Decimal("0.125"))
    points = rules.calculate_earned_points(col("total"), programme)
    assert_maps(
        spark, "total decimal(18,2)", points, {Decimal("0.99"): 7, Decimal("1.00"): 8}
    )


def test_loyalty_promo_code_is_compared_numerically(spark):
    expected = dict.fromkeys(["1", "01", "000001"], True)
    expected |= dict.fromkeys(
        ["1A", "A1", "11", "-1", "", "N/A", "99999999991", None], False
    )
    is_loyalty = coalesce(rules.is_loyalty_promo(DEFAULT_PROGRAMME), lit(False))
    assert_maps(spark, "promo_code string", is_loyalty, expected)


def test_legacy_store_codes_are_remapped(spark):
    expected = {
        "W07": "TH2",
        "W": "TH2",
        "w07": "w07",
        "I01": "I02",
        "I011": "I011",
        None: "0",
    }
    remapped = rules.remap_store_code(DEFAULT_PROGRAMME)
    assert_maps(spark, "legacy_store_code string", remapped, expected | {"": ""})


def test_invalid_dates_parse_to_null(spark):
    invalid_dates = dict.fromkeys([20240230, 20241301, 0, -5, 2024021, 202402011])
    expected = {19700102: 1, 20240229: 19782} | invalid_dates
    assert_maps(spark, "day int", days.to_epoch_day("day"), expected)


def test_month_numbers_cross_year_boundary(spark):
    next_month = days.month_from_number(days.month_number("month") + 1)
    assert_maps(spark, "month int", next_month, {202311: 202312, 202312: 202401})


def test_only_valid_times_are_parsed(spark):
    expected = {"00:00": 0, "23:59:59": 1439} | dict.fromkeys(
        ["24:00", "9:05", "--:--", "", None]
    )
    assert_maps(spark, "time string", days.parse_minute_of_day("time"), expected)
    expected = {"x-0930": 570, "2359": 1439} | dict.fromkeys(
        ["x-2400", "930", "x-0930\n", "０９３０"]
    )
    assert_maps(spark, "ticket_id string", days.ticket_minute("ticket_id"), expected)


def test_event_time_ignores_dst_transitions(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    seconds = unix_seconds(days.event_time(col("text").cast("timestamp_ntz")))
    expected = {
        "2024-03-10 01:30:00": 1710034200,
        "2024-03-10 02:30:00": 1710034200 + 3600,
    }
    assert_maps(spark, "text string", seconds, expected)
