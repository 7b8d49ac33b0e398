"""Tests for closes with case-insensitive code matching. The mixed-case codes are synthetic."""

from __future__ import annotations

from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import upper

from tests import odd_inputs
from tests.building import to_sorted_tuples, write_inputs
from tests.comparing import assert_same_rows, assert_same_tables
from tests.test_plan_shapes import find_table_scans
from tillpoints import (
    Chain,
    ClosePlan,
    Inputs,
    LineStore,
    Programme,
    Warehouse,
    close_days,
)
from tillpoints.catalog import QUERIES
from tillpoints.functions.collation import apply_collation, remove_collation
from tillpoints.operators.joins import lookup, lookup_dimension
from tillpoints.operators.key_sets import KeySet
from tillpoints.plans.close import run_close
from tillpoints.plans.repair import repair_fact
from tillpoints.session import create_literal_df, run_concurrently
from tillpoints.streaming.till_jobs import SnapshotStream

CASE_INSENSITIVE_PROGRAMME = Programme(ignore_case=True)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def respelled(spark, tmp_path_factory):
    """Return a factory that applies a function to every string in the edge-case inputs."""

    def make_inputs(convert_case) -> Inputs:
        def convert_row(row: dict) -> dict:
            return row | {
                key: convert_case(value)
                for key, value in row.items()
                if isinstance(value, str)
            }

        tables = {
            name: map(convert_row, rows)
            for name, rows in odd_inputs.generate_tables(seed=1).items()
        }
        return Inputs.from_folder(
            spark, write_inputs(tmp_path_factory.mktemp("case"), **tables)
        )

    return make_inputs


@pytest.fixture(scope="module")
def plans(respelled):
    """Return plans for mixed-case inputs (case-insensitive) and uppercase ones (case-sensitive)."""
    rng = Random(0)
    mixed_case_inputs = respelled(
        lambda text: "".join(rng.choice([c, c.swapcase()]) for c in text)
    )
    return ClosePlan(
        mixed_case_inputs, programme=CASE_INSENSITIVE_PROGRAMME
    ), ClosePlan(respelled(str.upper))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_all_lookup_types_respect_collation(spark, configure, settings):
    configure(settings)
    matching_codes = [
        "s101",
        "S101",
        "É1",
        "ΟΔΟΣ",
        "οδος",
        "οδοσ",
        "İ",
        "\N{KELVIN SIGN}",
    ]
    codes_df = create_literal_df(
        spark, zip([*matching_codes, "e1", "s0101", "i", None]), "code string"
    )
    master_df = create_literal_df(
        spark, zip(["S101", "é1", "Οδος", "İ".lower(), "k"]), "code string"
    )
    for programme, expected in (
        CASE_INSENSITIVE_PROGRAMME,
        sorted(zip(matching_codes)),
    ), (Programme(), [("S101",)]):
        df = apply_collation(codes_df, programme)
        lookup_df = apply_collation(master_df, programme)
        assert to_sorted_tuples(lookup(df, lookup_df, ["code"], "inner")) == expected
        assert (
            to_sorted_tuples(lookup_dimension(df, lookup_df, "code", "inner"))
            == expected
        )
        assert to_sorted_tuples(KeySet(lookup_df, ["code"]).matching(df)) == expected


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_case_insensitive_close_matches_uppercase_baseline(
    spark, plans, tmp_path, configure, settings
):
    configure(settings)
    mixed_case, baseline = warehouses = [
        Warehouse(spark, f"{tmp_path}/{name}") for name in "ab"
    ]
    run_concurrently(
        spark, *(partial(run_close, *args) for args in zip(plans, warehouses))
    )
    for name in ("snapshot", "ledger", "fact", "audit"):
        assert_same_rows(
            uppercase_strings(getattr(mixed_case, name).read()),
            getattr(baseline, name).read(),
        )
    assert mixed_case.ledger.read().filter("store_code = 's001'").count() > 0
    assert (
        repair_fact(plans[0].inputs, mixed_case)
        .filter("missing_rows + surplus_rows > 0")
        .isEmpty()
    )


def uppercase_strings(df):
    uncollated_df = remove_collation(df)
    return uncollated_df.withColumns(
        {name: upper(name) for name, dtype in uncollated_df.dtypes if dtype == "string"}
    )


def test_case_insensitive_queries_match_uppercase_baseline(spark, plans):
    def assert_query_matches(name: str) -> None:
        assert_same_tables(
            *(uppercase_strings(QUERIES[name](spark, plan)).toArrow() for plan in plans)
        )

    query_names = """
        enriched_lines reconciliation_flags campaign_discounts ticket_trace fact_rows fact_key_gaps
        chain_till_traffic sales_feed_validation pos_feed_validation feed_gaps discount_outcomes
        basket_pairs
        """.split()
    run_concurrently(
        spark, *(partial(assert_query_matches, name) for name in query_names)
    )


def test_ticket_with_inconsistent_case_across_sources(spark, tmp_path):
    day = 20240301
    amounts = {"gross": 15, "net": 15, "discount": 1, "ticket_total": 30}
    sale = {"day": day, "customer_type": 1, "promo_code": "1", **amounts}
    code_columns = (
        "chain_code",
        "store_code",
        "ticket_id",
        "customer_id",
        "product_code",
    )
    code_values = ("n1", "s1", f"s1-{day}-r1-7-1030", "c1", "pa")
    scan = {
        "day": day,
        "time": "10:30",
        "register": "R1",
        "ticket_number": "7",
        "points_spent": 9,
    }
    input_folder = write_inputs(
        tmp_path / "inputs",
        sales_lines=[
            sale | dict(zip(code_columns, map(convert_case, code_values)))
            for convert_case in (str, str.upper)
        ],
        pos_lines=[scan | {"legacy_store_code": "w07", "product_code": "pA"}],
        stores=[
            {"store_code": "S1", "chain_name": "north", "legacy_store_code": "th2"}
        ],
        products=[{"product_code": "PA"}],
        calendar=[{"day": day}],
        dim_store=[{"store_key": 4, "store_code": "s1 ", "chain_key": 1}],
        dim_product=[{"product_key": 5, "product_code": "Pa"}],
    )

    def close_and_read_fact(chain: str, ignore_case: bool) -> list[tuple]:
        programme = Programme(
            chains=(Chain("NORTH", "N1", 1),), ignore_case=ignore_case
        )
        inputs = Inputs.from_folder(spark, input_folder)
        warehouse = Warehouse(spark, str(tmp_path))
        close_days(inputs, warehouse, chain, day, day, programme=programme)
        columns = (
            "chain_code",
            "store_key",
            "product_key",
            "points_redeemed",
            "points_accrued",
        )
        return to_sorted_tuples(warehouse.fact.read(), *columns)

    assert close_and_read_fact("NORTH", False) == [("N1", None, None, 0, "2.000")]
    assert close_and_read_fact("North", True) == [
        ("N1", 4, 5, 0, "4.000"),
        ("N1", 4, 5, 9, "0.000"),
    ]
    with pytest.raises(ValueError, match="unknown chain"):
        close_and_read_fact("North", False)


def test_filters_on_codes_without_letters_are_pushed_down(plans, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    (scan,) = find_table_scans(plans[0].sales, "sales_lines")
    assert "StringStartsWith(chain_code,01)" in scan.partition("PushedFilters")[2]


def test_stateful_jobs_with_case_sensitive_keys_reject_ignore_case(plans, tmp_path):
    with pytest.raises(ValueError, match="cannot ignore case"):
        SnapshotStream(plans[0].inputs, str(tmp_path), CASE_INSENSITIVE_PROGRAMME)
    with pytest.raises(ValueError, match="cannot ignore case"):
        LineStore.create(plans[0], str(tmp_path))
