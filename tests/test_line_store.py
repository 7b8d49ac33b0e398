"""Tests that bucketed line and scan tables reproduce the `ClosePlan` results without a shuffle."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.building import list_parquet_files
from tests.comparing import assert_same_rows, assert_same_tables
from tests.event_log import recorded
from tests.test_plan_shapes import get_physical_plan
from tillpoints import ClosePlan, Inputs, LineStore, Programme
from tillpoints.cli import main
from tillpoints.operators.keys import LINE_KEY
from tillpoints.sources.inputs import MissingSourceError


@pytest.fixture(scope="module")
def plan(spark, odd_folder):
    return ClosePlan(Inputs.from_folder(spark, odd_folder))


@pytest.fixture(scope="module")
def folder(plan, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('lines')}/it's here"
    LineStore.create(plan, path, buckets=5)
    return path


@pytest.mark.parametrize("strict", [False, True])
def test_enriches_stored_lines_without_exchange_or_sort(spark, plan, folder, strict):
    programme = Programme(require_till_evidence=strict)
    expected = ClosePlan(plan.inputs, programme=programme).enriched_lines.toArrow()
    enriched_df = LineStore.open(spark, folder, programme).enriched_lines()
    assert not re.search(r"Exchange|Sort \[", get_physical_plan(enriched_df))
    with recorded(spark) as metrics:
        assert_same_tables(enriched_df.toArrow(), expected)
    assert [stage.rows_shuffled for stage in metrics.stages.values()] == [0]


def test_each_bucket_is_one_sorted_file(spark, folder):
    store = LineStore.open(spark, folder)
    for table in (store.lines, store.promotions, store.scans):
        buckets = [
            pq.ParquetFile(path).read(LINE_KEY)
            for path in list_parquet_files(table.path)
        ]
        order = [(key, "ascending") for key in LINE_KEY]
        assert len(buckets) == 5
        assert all(
            bucket == bucket.sort_by(order, null_placement="at_start")
            for bucket in buckets
        )


def test_reregisters_tables_dropped_from_catalog(spark, plan, folder):
    for table in spark.catalog.listTables(pattern="buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    enriched_df = LineStore.open(spark, folder).enriched_lines()
    assert "Exchange" not in get_physical_plan(enriched_df)
    assert_same_rows(enriched_df, plan.enriched_lines)


def test_late_scans_update_lines_without_rewriting_files(plan, tmp_path):
    feed_df = plan.inputs.raw("pos_lines")
    is_late = "hash(loaded_at, points_spent) % 3 = 0"
    initial_plan, late_plan = (
        ClosePlan(plan.inputs.replacing(pos_lines=feed_df.filter(condition)))
        for condition in (f"NOT {is_late}", is_late)
    )
    store = LineStore.create(initial_plan, str(tmp_path))
    initial_files = list_parquet_files(tmp_path)
    for batch in (1, 2):
        store.add_scans(late_plan.scans, batch)
    assert initial_files < list_parquet_files(tmp_path)
    assert_same_rows(store.enriched_lines(), plan.enriched_lines)
    changed_df = plan.enriched_lines.exceptAll(initial_plan.enriched_lines)
    assert store.changes(1).count() == changed_df.count() > 0
    assert store.changes(2).count() == 0 and "Exchange" not in get_physical_plan(
        store.changes(2)
    )


def test_rejects_opening_incomplete_store_or_overwriting_existing(
    spark, plan, folder, tmp_path
):
    LineStore(spark, str(tmp_path), 2, plan.programme).promotions.append(
        plan.promoted_keys
    )
    with pytest.raises(MissingSourceError, match="in full"):
        LineStore.open(spark, str(tmp_path))
    with pytest.raises(ValueError, match="already holds lines"):
        LineStore.create(plan, folder)


def test_cli_stores_lines_and_reports_changes_from_late_scans(
    spark, odd_folder, tmp_path
):
    common_args = (
        f"--inputs {odd_folder} --folder {tmp_path}/lines --chain ALPHA".split()
    )
    main(["store-lines", *common_args, "--as-of", "2024-03-27", "--buckets", "2"])
    main(
        [
            "add-scans",
            *common_args,
            *f"--since 2024-03-27 --batch 1 --out {tmp_path}/out".split(),
        ]
    )
    changed_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        changed_df.count() > 0
        and changed_df.filter("is_valid < is_valid_before").count() == 0
    )
