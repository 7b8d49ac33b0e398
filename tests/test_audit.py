"""Test audit totals observed during close writes, and that queries read each feed at most twice."""

from __future__ import annotations

import pytest

from tests.building import to_sorted_tuples
from tests.comparing import assert_same_rows
from tillpoints import Chain, ClosePlan, Inputs, Programme, Scope, Warehouse
from tillpoints.catalog import QUERIES
from tillpoints.check_sql import build_statement
from tillpoints.plans import close
from tillpoints.plans.late_rows import FEEDS


@pytest.fixture
def inputs(spark, odd_folder):
    return Inputs.from_folder(spark, odd_folder)


def test_chain_without_data_has_null_sums_and_zero_counts(spark, inputs, tmp_path):
    programme = Programme(chains=(*Programme().chains, Chain("IDLE", "0.9", 9)))
    plan = ClosePlan(inputs, programme=programme)
    totals = close.run_close(plan, Warehouse(spark, str(tmp_path)))
    assert to_sorted_tuples(totals)[0] == ("0.9", None, 0, *[None] * 6, 0, 0)
    assert_same_rows(totals, close.dry_run_close(plan))


def test_audit_of_multiple_chain_days_matches_individual_closes(inputs):
    chain_days = [("01", 20240228), ("02", 20240229)]
    first_df, second_df = (
        close.dry_run_close(ClosePlan(inputs, Scope.of([chain_day])))
        for chain_day in chain_days
    )
    assert_same_rows(
        close.dry_run_close(ClosePlan(inputs, Scope.of(chain_days))),
        first_df.union(second_df),
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_totals",
        "discount_allocation",
        "enriched_lines",
        "points_redemption",
        "ticket_trace",
    ],
)
def test_query_reads_each_feed_at_most_twice(spark, inputs, name):
    def with_row_counter(feed, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return inputs.raw(feed).mapInArrow(count_rows, inputs.raw(feed).schema)

    row_counters = {feed: spark.sparkContext.accumulator(0) for feed in FEEDS}
    instrumented_inputs = inputs.replacing(
        **{
            feed: with_row_counter(feed, counter)
            for feed, counter in row_counters.items()
        }
    )
    QUERIES[name](spark, ClosePlan(instrumented_inputs)).collect()
    for feed, counter in row_counters.items():
        assert 0 < counter.value <= 2 * inputs.raw(feed).count(), feed
