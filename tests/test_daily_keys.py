"""Tests for semi-joins on day-partitioned feeds when keys exceed one Bloom filter's capacity."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.building import to_sorted_tuples
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.event_log import recorded
from tillpoints import ClosePlan, Inputs, Source, StoreFeed
from tillpoints.catalog import QUERIES
from tillpoints.check_sql import build_statement
from tillpoints.functions.collation import CASE_INSENSITIVE_STRING
from tillpoints.operators.daily_keys import (
    DailyKeySet,
    SpanFilters,
    is_partitioned_by_day,
    pack_days,
)
from tillpoints.operators.key_sets import BLOOM_FILTER_MAX_BYTES_SETTING
from tillpoints.session import cached, create_literal_df, materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
KEY_COLUMNS = ["day", "ticket"]


def round_trip_parquet(df, path):
    df.write.partitionBy("day").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


@pytest.fixture
def span_counts(monkeypatch) -> list[int]:
    """Record the number of spans on each call to `SpanFilters.sift`."""
    counts, original_sift = [], SpanFilters.sift

    def sift_spy(self, rows):
        counts.append(len(self.filters))
        return original_sift(self, rows)

    monkeypatch.setattr(SpanFilters, "sift", sift_spy)
    return counts


@settings(deadline=None, max_examples=25)
@given(st.dictionaries(st.integers(1, 31), st.integers(1, 100), max_size=12))
def test_pack_days_greedily_assigns_each_day_to_one_span(key_counts):
    spans = pack_days(key_counts.items(), max_bytes=100)
    days_by_span = [
        [day for day in sorted(key_counts) if first <= day <= last]
        for first, last, _ in spans
    ]
    assert sum(days_by_span, []) == sorted(key_counts)
    for span, days in zip(spans, days_by_span):
        assert span.key_count == sum(map(key_counts.get, days))
        assert span.key_count <= 64 or len(days) == 1
    assert all(
        prev_span.key_count + key_counts[next_span.first_day] > 64
        for prev_span, next_span in zip(spans, spans[1:])
    )


def test_day_partitioning_is_detected_only_for_file_scans_partitioned_by_day(
    spark, tmp_path
):
    df = create_literal_df(spark, [(1, "a"), (2, "b")], "day int, ticket string")
    partitioned_df = round_trip_parquet(df, tmp_path / "days")
    df.write.partitionBy("ticket").parquet(f"{tmp_path}/tickets")
    assert is_partitioned_by_day(partitioned_df.join(df, "day", "left_semi"))
    assert not is_partitioned_by_day(spark.read.parquet(f"{tmp_path}/tickets"))
    assert not is_partitioned_by_day(df) and not is_partitioned_by_day(
        materialize(partitioned_df)
    )
    with cached(partitioned_df.distinct()) as cached_df:
        assert not is_partitioned_by_day(cached_df.filter("day > 0"))


def test_multi_day_semi_join_scans_feed_once_and_limits_shuffle(
    spark, tmp_path, configure
):
    configure(NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "512"})
    day = (col("id") % 10).cast("int")
    ticket = expr("id div 10")
    feed_df = round_trip_parquet(
        spark.range(0, 250_000, 1, 2).select(day, ticket).toDF(*KEY_COLUMNS),
        tmp_path / "feed",
    )
    keys_df = feed_df.filter("ticket % 50 = 0 AND day > 0")
    key_set = DailyKeySet(keys_df, KEY_COLUMNS)
    assert key_set.filter is None
    with recorded(spark) as metrics:
        actual = to_sorted_tuples(key_set.matching(feed_df))
    assert actual == to_sorted_tuples(keys_df)
    assert len(metrics.scans(25_000)) == 9
    assert sum(stage.rows_read for stage in metrics.stages.values()) < 1.1 * 250_000
    assert sum(stage.rows_shuffled for stage in metrics.stages.values()) < 250_000 / 10


@pytest.mark.parametrize("text", ["string", CASE_INSENSITIVE_STRING])
def test_edge_case_keys_match_plain_semi_join(
    spark, tmp_path, configure, span_counts, text
):
    configure(NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "8"})

    def build_keys_df(rows):
        raw_df = create_literal_df(spark, rows, "day int, ticket string")
        return raw_df.withColumn("ticket", col("ticket").cast(text))

    edge_case_keys = [(None, "a"), (1, None), (1, "a"), (1, "a"), (5, "")]
    hot_day_keys = [(3, f"t{number}") for number in range(300)]
    keys_df = build_keys_df([*edge_case_keys, *hot_day_keys[:200]])
    feed_df = build_keys_df(
        [*edge_case_keys, *hot_day_keys, (1, "A"), (2, "a"), (5, "a"), (9, "a")]
    )
    key_set = DailyKeySet(keys_df, KEY_COLUMNS)
    expected = to_sorted_tuples(
        feed_df.join(keys_df, KEY_COLUMNS, "left_semi"), *KEY_COLUMNS
    )
    for df in feed_df, round_trip_parquet(feed_df, tmp_path / "feed"):
        assert to_sorted_tuples(key_set.matching(df), *KEY_COLUMNS) == expected
    assert span_counts == [3] and ((1, "A") in expected) == (
        text == CASE_INSENSITIVE_STRING
    )


def test_keys_with_null_day_match_nothing(spark, tmp_path, configure, span_counts):
    configure(NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "8"})
    null_day_df = create_literal_df(
        spark, [(None, ticket) for ticket in range(20)], "day int, ticket long"
    )
    feed_df = round_trip_parquet(null_day_df, tmp_path / "feed")
    for keys_df in null_day_df, null_day_df.limit(0):
        assert_same_rows(
            DailyKeySet(keys_df, KEY_COLUMNS).matching(feed_df), feed_df.limit(0)
        )
    assert span_counts == [0]


@pytest.mark.parametrize(
    "name", ["points_redemption", "enriched_lines", "redemption_baskets"]
)
def test_queries_on_day_partitioned_feeds_match_reference_sql(
    spark, odd_folder, tmp_path, configure, span_counts, name
):
    inputs = Inputs.from_folder(spark, odd_folder)
    round_trip_parquet(inputs.raw("sales_lines"), tmp_path / "sales")
    StoreFeed(spark, f"{tmp_path}/tills").append(inputs.raw("pos_lines"), daily=True)
    partitioned_inputs = inputs.replacing(
        sales_lines=Source(f"{tmp_path}/sales"),
        pos_lines=Source(f"{tmp_path}/tills", "by_store"),
    )
    configure(NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "16"})
    assert_matches_sql(
        QUERIES[name](spark, ClosePlan(partitioned_inputs)),
        build_statement(name),
        odd_folder,
    )
    assert span_counts and min(span_counts) > 1
