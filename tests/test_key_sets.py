"""Tests for the Bloom filter and the semi-joins that use it to avoid shuffling a whole feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, size

from tests.building import to_sorted_tuples
from tests.comparing import assert_same_rows, assert_same_tables
from tests.event_log import recorded
from tillpoints import ClosePlan, Inputs
from tillpoints.operators.bloom import BloomFilter, FilterShape
from tillpoints.operators.joins import BROADCAST_LIMIT
from tillpoints.operators.key_sets import BLOOM_FILTER_MAX_BYTES_SETTING, KeySet
from tillpoints.session import create_literal_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def build_keyed_df(spark, start: int, end: int):
    ticket = concat(lit("T"), expr("id div 7")).alias("ticket")
    return spark.range(start, end, 1, 4).select(
        ticket, (col("id") % 7).alias("product")
    )


@pytest.mark.parametrize("key_count", [0, 1, 4, 5, 10**6, 10**8, 10**12])
def test_bloom_filter_stays_within_size_limit(key_count):
    shape = FilterShape.fitting(key_count)
    assert shape.words.bit_count() == 1 and shape.size <= min(
        BROADCAST_LIMIT, 4 * key_count + 8
    )
    assert (shape.false_positive_rate < 0.01) == (key_count <= 10**6)
    assert FilterShape.fitting(key_count, max_bytes=1000).size <= 512


@pytest.mark.parametrize("max_bytes", [BROADCAST_LIMIT, 2**15, 2**13])
def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, max_bytes
):
    keys_df = build_keyed_df(spark, 0, 30_000)
    absent_keys_df = build_keyed_df(spark, 30_000, 530_000)
    bloom = BloomFilter(
        keys_df, keys_df.columns, FilterShape.fitting(30_000, max_bytes)
    )
    assert_same_rows(bloom.sift(keys_df), keys_df)
    expected_rate = bloom.shape.false_positive_rate
    assert bloom.sift(absent_keys_df).count() / 500_000 == pytest.approx(
        expected_rate, rel=0.15
    )
    assert (
        bloom.pages.agg(F.sum(8 * size("_words"))).first()[0]
        == bloom.shape.size
        <= max_bytes
    )


@pytest.mark.parametrize(
    "settings, has_filter",
    [
        ({}, False),
        (NO_BROADCAST, True),
        (NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "256"}, True),
        (NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "8"}, False),
    ],
)
def test_key_set_matches_left_semi_join(spark, configure, settings, has_filter):
    configure(settings)
    null_keys_df = create_literal_df(
        spark, [(None, 1), ("T1", None)], "ticket string, product long"
    )
    keys_df = (
        build_keyed_df(spark, 0, 1000)
        .union(build_keyed_df(spark, 0, 10))
        .union(null_keys_df)
    )
    df = (
        build_keyed_df(spark, 500, 9000)
        .union(keys_df)
        .select(lit("x").alias("value"), "*")
    )
    key_set = KeySet(keys_df, keys_df.columns)
    assert (key_set.filter is not None) == has_filter
    expected_df = df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    assert_same_rows(key_set.matching(df), expected_df)
    assert (
        to_sorted_tuples(KeySet(keys_df.limit(0), keys_df.columns).matching(df)) == []
    )


@pytest.mark.parametrize(
    "table, feed",
    [
        ("loyalty_facts", "pos_lines"),
        ("line_facts", "pos_lines"),
        ("loyalty_lines", "sales_lines"),
    ],
)
def test_shuffles_small_fraction_of_feed_without_broadcast(
    spark, data_root, configure, table, feed
):
    inputs = Inputs.from_folder(spark, str(data_root / "sf0.01"))
    expected = getattr(ClosePlan(inputs), table).toArrow()
    feed_row_count = inputs.raw(feed).count()
    configure(NO_BROADCAST)
    actual_df = getattr(ClosePlan(inputs), table)
    with recorded(spark) as metrics:
        assert_same_tables(actual_df.toArrow(), expected)
    (scan,) = metrics.scans(feed_row_count)
    assert expected.num_rows / 2 < scan.rows_shuffled < feed_row_count / 8
