"""Tests that flagging rows by a subset of known keys is exact and avoids a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.comparing import assert_same_tables
from tests.event_log import recorded
from tests.test_key_sets import NO_BROADCAST, build_keyed_df
from tillpoints.functions.codes import to_flag
from tillpoints.operators.key_sets import BLOOM_FILTER_MAX_BYTES_SETTING, KeySubset
from tillpoints.session import create_literal_df


@pytest.mark.parametrize(
    "settings, is_shuffled",
    [
        ({}, False),
        (NO_BROADCAST, False),
        (NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "256"}, False),
        (NO_BROADCAST | {BLOOM_FILTER_MAX_BYTES_SETTING: "8"}, True),
    ],
)
def test_flags_are_exact_at_any_bloom_filter_saturation(
    spark, configure, settings, is_shuffled
):
    configure(settings)
    null_keys_df = create_literal_df(
        spark, [(None, 1), ("T1", None)], "ticket string, product long"
    )
    keys_df = build_keyed_df(spark, 0, 7000).union(null_keys_df)
    in_subset = col("product") == 1
    df = keys_df.union(keys_df)
    flagged_df = KeySubset(keys_df, keys_df.columns, in_subset).mark(df, "mark")
    with recorded(spark) as metrics:
        actual = flagged_df.toArrow()
    expected_df = df.withColumn("mark", to_flag(in_subset & isnotnull("ticket")))
    assert_same_tables(actual, expected_df.toArrow())
    assert (metrics.bytes_shuffled > 0) == is_shuffled
