"""Streaming jobs that consume the point-of-sale (POS) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, make_interval, session_window
from pyspark.sql.streaming import DataStreamWriter

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag
from tillpoints.functions.days import (
    arrival_lag_days,
    parse_minute_of_day,
    scan_timestamp,
    seconds_between,
    ticket_shift,
)
from tillpoints.functions.money import total
from tillpoints.operators import till
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.sources.tables import DailyTable, Table
from tillpoints.streaming.job import StreamJob
from tillpoints.streaming.schemas import HOURLY_COUNTS, SESSIONS, SNAPSHOT_BY_SHIFT
from tillpoints.streaming.sinks import MergeOnReadSink, DailyUpsertSink

# The monitoring jobs drop rows loaded more than this many days after the day of sale.
MONITORED_LAG_DAYS = 2


def _get_monitored_rows(plan: ClosePlan) -> DataFrame:
    is_on_time = arrival_lag_days() <= MONITORED_LAG_DAYS
    valid_df = plan.pos.filter(is_on_time & parse_minute_of_day("time").isNotNull())
    return valid_df.withColumn("moment", scan_timestamp())


class SnapshotStream(StreamJob):
    """Maintains the POS snapshot, deduplicating scans and flagging existing rows from late data.

    The snapshot table is the only state, so late rows are never dropped. All scans of a ticket
    share one shift partition of their day, and each batch rewrites only the affected partitions.
    """

    feeds = ("pos_lines",)

    @property
    def table(self) -> DailyTable:
        """The target snapshot table."""
        path = f"{self.folder}/pos_snapshot"
        return DailyTable(self.spark, path, SNAPSHOT_BY_SHIFT, subfolders=("shift",))

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        upsert = DailyUpsertSink(self.table, f"{self.folder}/staging", till.snapshot)
        scans_df = plan.scans.withColumn(
            "shift", ticket_shift("ticket_id", self.shift_hours)
        )
        return scans_df.drop("loaded_at").writeStream.foreachBatch(upsert)

    def result(self) -> DataFrame:
        return self.table.read().drop("shift")


class HourlyRedemptionsStream(StreamJob):
    """Incrementally aggregates scan counts and points spent per store and hour of sale.

    Each batch writes partial aggregates that can be summed in any order. There is no watermark,
    so a future-dated row cannot cause other rows to be dropped as late.
    """

    feeds = ("pos_lines",)

    HOUR = ["legacy_store_code", "day", "sale_hour"]
    COUNTS = ["line_count", "redemption_lines", "points_spent"]

    @property
    def log(self) -> MergeOnReadSink:
        """The sink for each batch's partial aggregates."""
        return MergeOnReadSink(
            Table(self.spark, f"{self.folder}/hours", HOURLY_COUNTS), self._added
        )

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.log(self._added(batch_df), batch_id)

        scans_df = _get_monitored_rows(plan).select(
            rules.remap_store_code(self.programme).alias("legacy_store_code"),
            "day",
            hour("moment").alias("sale_hour"),
            lit(1).alias("line_count"),
            to_flag(rules.is_redemption_scan(self.programme)).alias("redemption_lines"),
            "points_spent",
        )
        return scans_df.writeStream.foreachBatch(write_batch)

    def result(self) -> DataFrame:
        return self.log.read()

    def _added(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(self.HOUR).agg(
            *(total(name).alias(name) for name in self.COUNTS)
        )


class CashierSessionsStream(StreamJob):
    """Groups each cashier's scans into sessions that end after more than 30 minutes of inactivity.

    Each batch writes partial sessions, and those within the session gap are merged on compaction
    or read. Unlike a watermarked session window, this exposes open sessions and lets an
    out-of-order row merge two existing ones.
    """

    feeds = ("pos_lines",)

    PAUSE_MINUTES = 30

    @property
    def log(self) -> MergeOnReadSink:
        """The sink for each batch's partial sessions."""
        return MergeOnReadSink(
            Table(self.spark, f"{self.folder}/sessions", SESSIONS), self._joined
        )

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            minute_totals_df = batch_df.groupBy(
                "cashier", col("moment").alias("first_scan")
            ).agg(
                count("*").alias("line_count"),
                total("points_spent").alias("points_spent"),
            )
            self.log(
                self._joined(
                    minute_totals_df.withColumn("last_scan", col("first_scan"))
                ),
                batch_id,
            )

        scans_df = _get_monitored_rows(plan).filter(col("cashier").isNotNull())
        return scans_df.select(
            "cashier", "moment", "points_spent"
        ).writeStream.foreachBatch(write_batch)

    def result(self) -> DataFrame:
        return self.log.read()

    def _joined(self, partial_sessions_df: DataFrame) -> DataFrame:
        session_seconds = seconds_between("first_scan", "last_scan")
        gap_duration = make_interval(
            mins=lit(self.PAUSE_MINUTES), secs=session_seconds + 1
        )
        return (
            partial_sessions_df.groupBy(
                "cashier", session_window("first_scan", gap_duration)
            )
            .agg(
                F.min("first_scan").alias("first_scan"),
                F.max("last_scan").alias("last_scan"),
                F.sum("line_count").alias("line_count"),
                F.sum("points_spent").alias("points_spent"),
            )
            .drop("session_window")
        )
