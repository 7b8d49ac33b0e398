"""Tests for streaming jobs with varying batch boundaries, out-of-order data and batch replays."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import odd_inputs
from tests.building import (
    build_arrow_table,
    list_parquet_files,
    make_ledger_entry,
    build_dataframe,
    to_sorted_tuples,
    write_inputs,
)
from tests.comparing import assert_matches_sql
from tillpoints import Inputs, Programme, Warehouse
from tillpoints.check_sql import build_statement
from tillpoints.plans.close import check_fact_counts
from tillpoints.sources import files
from tillpoints.sources.tables import DailyTable, Table
from tillpoints.streaming import ledger_jobs, sales_jobs, till_jobs
from tillpoints.streaming.sinks import MergeOnReadSink, DailyAppendSink, DailyUpsertSink

EDGE_CASE_TABLES = odd_inputs.generate_tables(seed=1)


@pytest.fixture
def new_job(spark, odd_folder, tmp_path):
    return lambda job_type: job_type(
        Inputs.from_folder(spark, odd_folder), str(tmp_path / "job")
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one landing file per feed and runs a job on the available data."""

    def write_and_process(job, **feeds):
        for name, rows in feeds.items():
            feed_dir = tmp_path / "landing" / name
            feed_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                build_arrow_table(name, rows),
                feed_dir / f"{len(list_parquet_files(feed_dir))}.parquet",
            )
        job.catch_up(str(tmp_path / "landing"))

    return write_and_process


def delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type, sql",
    [
        (till_jobs.SnapshotStream, "pos_snapshot"),
        (till_jobs.HourlyRedemptionsStream, "stream_hourly_redemptions"),
        (till_jobs.CashierSessionsStream, "stream_cashier_sessions"),
        (sales_jobs.TicketPointsStream, "stream_ticket_points"),
        (sales_jobs.AccrualStream, "points_accrual"),
        (sales_jobs.RedemptionMatchStream, "stream_redemption_match"),
        (ledger_jobs.BalancesStream, "stream_balances"),
        (ledger_jobs.FactStream, "fact_load"),
    ],
)
def test_batches_are_applied_exactly_once_in_any_order(
    new_job, deliver, tmp_path, job_type, sql
):
    first_batch = {feed: EDGE_CASE_TABLES[feed][:500] for feed in job_type.feeds}
    second_batch = {feed: EDGE_CASE_TABLES[feed][500:] for feed in job_type.feeds}

    deliver(new_job(job_type), **first_batch)
    partial_input_dir = write_inputs(
        tmp_path / "seen", **EDGE_CASE_TABLES | first_batch
    )
    assert_matches_sql(
        new_job(job_type).result(), build_statement(sql), partial_input_dir
    )

    delete_last_commit(new_job(job_type))
    deliver(new_job(job_type), **second_batch)
    full_input_dir = write_inputs(tmp_path / "everything", **EDGE_CASE_TABLES)
    assert_matches_sql(new_job(job_type).result(), build_statement(sql), full_input_dir)


def make_scan(day, time, loaded_at, **columns):
    row = {"day": day, "time": time, "loaded_at": datetime.fromisoformat(loaded_at)}
    return (
        row | {"cashier": "E1", "legacy_store_code": "W01", "points_spent": 5} | columns
    )


def test_late_scan_merges_sessions_across_midnight(new_job, deliver):
    job = new_job(till_jobs.CashierSessionsStream)
    event_times = [(20240229, "23:30"), (20240301, "00:30"), (20240301, "01:01")]
    deliver(
        job,
        pos_lines=[make_scan(*event_time, "2024-03-01") for event_time in event_times],
    )
    assert job.result().count() == 3
    deliver(job, pos_lines=[make_scan(20240301, "00:00:59", "2024-03-03 23:59")])
    assert to_sorted_tuples(job.result()) == [
        ("E1", datetime(2024, 2, 29, 23, 30), datetime(2024, 3, 1, 0, 30), 3, 15),
        ("E1", datetime(2024, 3, 1, 1, 1), datetime(2024, 3, 1, 1, 1), 1, 5),
    ]


def test_future_event_time_does_not_drop_on_time_rows(new_job, deliver):
    job = new_job(till_jobs.HourlyRedemptionsStream)
    future_scan = make_scan(20240331, "09:00", "2024-03-01 09:00")
    deliver(
        job, pos_lines=[make_scan(20240301, "00:10", "2024-03-01 00:11"), future_scan]
    )
    on_time = "2024-03-03 23:59"
    too_late = "2024-03-04 00:00"
    deliver(
        job,
        pos_lines=[make_scan(20240301, "00:20", time) for time in (on_time, too_late)],
    )
    assert to_sorted_tuples(job.result()) == [
        ("TH2", 20240301, 0, 2, 2, 10),
        ("TH2", 20240331, 9, 1, 1, 5),
    ]


def test_future_event_and_load_times_do_not_drop_on_time_rows(new_job, deliver):
    job = new_job(till_jobs.HourlyRedemptionsStream)
    deliver(job, pos_lines=[make_scan(20240331, "09:00", "2024-03-31 09:00")])
    deliver(job, pos_lines=[make_scan(20240301, "09:00", "2024-03-01 09:00")])
    assert to_sorted_tuples(job.result()) == [
        ("TH2", 20240301, 9, 1, 1, 5),
        ("TH2", 20240331, 9, 1, 1, 5),
    ]


@pytest.mark.parametrize(
    "job_type", [till_jobs.SnapshotStream, sales_jobs.RedemptionMatchStream]
)
def test_late_scan_does_not_rewrite_other_shift_partitions(new_job, deliver, job_type):
    def make_feeds(*times):
        ticket = {"register": "1", "ticket_number": "1", "product_code": "P1"}
        scans = [make_scan(20240301, time, "2024-03-02", **ticket) for time in times]
        return {"sales_lines": [], "pos_lines": scans}

    def list_morning_files():
        return {
            path for path in list_parquet_files(job.folder) if "shift=1" in path.parts
        }

    job = new_job(job_type)
    deliver(job, **make_feeds("09:00", "20:00"))
    files_before = list_morning_files()
    deliver(job, **make_feeds("20:01"))
    assert files_before and list_morning_files() == files_before


def test_streamed_fact_table_passes_warehouse_count_check(spark, new_job, deliver):
    job = new_job(ledger_jobs.FactStream)
    deliver(job, ledger_history=EDGE_CASE_TABLES["ledger_history"])
    warehouse = Warehouse(spark, job.folder)
    warehouse.ledger.append(job.inputs.raw("ledger_history"))
    check_fact_counts(job.inputs, warehouse, Programme().scope())


def test_append_sink_recovers_from_crash_before_or_after_publish(
    spark, tmp_path, monkeypatch
):
    ledger = Warehouse(spark, str(tmp_path)).ledger
    sink = DailyAppendSink(ledger, str(tmp_path / "staging"))
    batch_df = build_dataframe(
        spark,
        "ledger_history",
        [make_ledger_entry(20240101), make_ledger_entry(20240102)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish", lambda *_: None)
        sink(batch_df, 0)
    assert ledger.read().count() == 0
    for batch_id in (0, 0, 1):
        sink(batch_df, batch_id)
    assert (
        to_sorted_tuples(ledger.read(), "day") == [(20240101,)] * 2 + [(20240102,)] * 2
    )


def test_scan_confirms_sale_within_48_hours_inclusive(new_job, deliver):
    def make_sales_line(product, loaded_at):
        ticket = {
            "chain_code": "01",
            "ticket_id": "S001-20240301-1-1-0900",
            "promo_code": "1",
        }
        return make_scan(20240301, None, loaded_at, product_code=product, **ticket)

    def make_pos_line(product, loaded_at):
        ticket = {"register": "1", "ticket_number": "1"}
        return make_scan(20240301, "09:00", loaded_at, product_code=product, **ticket)

    job = new_job(sales_jobs.RedemptionMatchStream)
    start = "2024-03-01 09:00"
    on_time = "2024-03-03 09:00"
    too_late = "2024-03-03 09:00:01"
    deliver(
        job,
        sales_lines=[make_sales_line("A", start), make_sales_line("B", start)],
        pos_lines=[make_pos_line("C", start)],
    )
    assert to_sorted_tuples(job.result(), "is_confirmed") == [(0,), (0,)]
    later_scans = [make_pos_line("A", on_time), make_pos_line("B", too_late)] * 2
    deliver(job, sales_lines=[make_sales_line("C", on_time)], pos_lines=later_scans)
    actual = to_sorted_tuples(
        job.result(), "product_code", "is_confirmed", "points_spent"
    )
    assert actual == [("A", 1, 5), ("B", 0, None), ("C", 1, 5)]


def test_quarantines_lines_with_late_or_missing_load_time(new_job, deliver):
    base_line = {
        "day": 20240301,
        "chain_code": "01",
        "customer_type": 1,
        "ticket_total": 15,
    }
    load_times = {
        "prompt": datetime(2024, 3, 8, 23),
        "late": datetime(2024, 3, 9),
        "untimed": None,
    }
    lines = [
        base_line | {"ticket_id": name, "loaded_at": time}
        for name, time in load_times.items()
    ]
    job = new_job(sales_jobs.TicketPointsStream)
    deliver(job, sales_lines=lines)
    assert to_sorted_tuples(job.result(), "ticket_id", "ticket_points") == [
        ("prompt", 2)
    ]
    assert to_sorted_tuples(job.set_aside.table.read(), "ticket_id") == [
        ("late",),
        ("untimed",),
    ]


def test_merge_on_read_sink_is_idempotent_across_compactions(spark, tmp_path):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    sink = MergeOnReadSink(
        table, lambda df: df.agg(F.sum("id").alias("id")), fold_every=2
    )
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 5, 5):
        sink(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert to_sorted_tuples(sink.read()) == [(111111,)]
    assert {Path(name).parent.name for name in sink.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_upsert_sink_recovers_from_crash_during_publish(spark, tmp_path, monkeypatch):
    ledger = Warehouse(spark, str(tmp_path)).ledger
    sink = DailyUpsertSink(ledger, str(tmp_path / "staging"), merge=lambda df: df)
    first_df, second_df = (
        build_dataframe(spark, "ledger_history", [make_ledger_entry(20240101, name)])
        for name in "AB"
    )
    sink(first_df, 0)

    def truncate_and_fail(table, df):
        table.replace(df.limit(0))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DailyTable, "overwrite_days", truncate_and_fail)
        sink(second_df, 1)
    for _ in range(2):
        sink(second_df, 1)
    assert to_sorted_tuples(ledger.read(), "customer_id") == [("A",), ("B",)]
