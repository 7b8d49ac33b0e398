"""Tests for the store-partitioned POS feed: lossless round trips and partition pruning."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import rtrim

from tests.building import list_parquet_files, build_dataframe, to_sorted_tuples
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.event_log import recorded
from tillpoints import (
    ClosePlan,
    Inputs,
    Programme,
    Source,
    StoreFeed,
    Warehouse,
    close_days,
)
from tillpoints.check_sql import build_statement
from tillpoints.cli import main

# POS store codes sent by the first chain's redeeming stores in the edge-case inputs: a remapped
# code, a code shared with the other chain, and null.
ALPHA_CODES = ["W07", "L04", None]


@pytest.fixture
def inputs(spark, odd_folder):
    return Inputs.from_folder(spark, odd_folder)


def code_of(file: Path) -> str | None:
    dir_name = unquote(file.parent.name)
    return (
        dir_name.removeprefix("till=s").rstrip()
        if dir_name.startswith("till=s")
        else None
    )


@pytest.mark.parametrize("daily", [False, True])
def test_round_trip_preserves_store_codes(spark, tmp_path, daily):
    codes = [
        None,
        "",
        " ",
        "0",
        "007",
        "7",
        "W07 ",
        "w07",
        "a/b=c%20",
        "..",
        "null",
        "1e3",
    ]
    scans = [
        {"legacy_store_code": code, "day": day}
        for code in codes
        for day in (20240301, None)
    ]
    feed = StoreFeed(spark, str(tmp_path))
    df = build_dataframe(spark, "pos_lines", scans)
    for _ in range(2):
        feed.append(df, daily)
    assert_same_rows(feed.read(), df.union(df))
    with pytest.raises(ValueError, match="laid out"):
        feed.append(df, not daily)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_close_prunes_partitions_of_other_chains(
    spark, inputs, odd_folder, tmp_path, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    main(["file-by-store", "--inputs", odd_folder, "--folder", f"{tmp_path}/tills"])
    other_files = [
        file
        for file in list_parquet_files(tmp_path)
        if code_of(file) not in ALPHA_CODES
    ]
    assert {"", "I01", "L06", "w07"} <= set(map(code_of, other_files))
    for file in other_files:
        # Deliberately corrupt the file so that any task that opens it fails.
        file.write_bytes(bytes(file.stat().st_size))

    partitioned_inputs = inputs.replacing(
        pos_lines=Source(f"{tmp_path}/tills", "by_store")
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    close_days(partitioned_inputs, warehouse, "ALPHA", 20240201, 20240331)
    for table, name in (warehouse.snapshot, "pos_snapshot"), (
        warehouse.ledger,
        "ledger_entries",
    ):
        assert_matches_sql(
            table.read(), f"{build_statement(name)} WHERE chain_code = '01'", odd_folder
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ClosePlan(partitioned_inputs, Programme().scope("BETA")).scans.count()


def test_daily_partitions_are_pruned_by_day_and_store(spark, inputs, tmp_path):
    pos_df = inputs.raw("pos_lines")
    scope = Programme().scope("ALPHA", 20240229, 20240229)
    StoreFeed(spark, str(tmp_path)).append(pos_df, daily=True)
    scans_df = ClosePlan(
        inputs.replacing(pos_lines=Source(str(tmp_path), "by_store")), scope
    ).scans
    with recorded(spark) as metrics:
        actual = to_sorted_tuples(scans_df)
    assert actual == to_sorted_tuples(ClosePlan(inputs, scope).scans)
    assert {row[3] for row in actual} == {"TH2", "L04", "0"}

    code = rtrim("legacy_store_code")
    expected_count = (
        pos_df.filter("day = 20240229")
        .filter(code.isin(ALPHA_CODES) | code.isNull())
        .count()
    )
    assert (
        len(metrics.scans(expected_count)) == 1 and expected_count < pos_df.count() / 5
    )


def test_externally_partitioned_feed_is_pruned(spark, inputs, tmp_path):
    pos_df = inputs.raw("pos_lines")
    scope = Programme().scope("BETA")
    pos_df.write.partitionBy("legacy_store_code").parquet(f"{tmp_path}/tills")
    scans_df = ClosePlan(
        inputs.replacing(pos_lines=Source(f"{tmp_path}/tills")), scope
    ).scans
    with recorded(spark) as metrics:
        actual = to_sorted_tuples(scans_df)
    assert actual == to_sorted_tuples(ClosePlan(inputs, scope).scans)
    expected_count = pos_df.filter("rtrim(legacy_store_code) IN ('I01', 'L04')").count()
    assert len(metrics.scans(expected_count)) == 1
