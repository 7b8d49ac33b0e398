"""Streaming jobs that consume the sales feed, alone or together with the POS feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    greatest,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from tillpoints.functions import rules
from tillpoints.functions.days import (
    arrival_lag_days,
    event_time,
    seconds_between,
    ticket_shift,
)
from tillpoints.operators.joins import lookup, stack
from tillpoints.operators.keys import LINE_KEY, TICKET_KEY
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.scope import Scope
from tillpoints.session import cached
from tillpoints.sources.schemas import ACCRUAL, SALES_LINES
from tillpoints.sources.tables import DailyTable, Table
from tillpoints.streaming.job import StreamJob
from tillpoints.streaming.schemas import MATCHES, LINE_KEY_ARRIVALS, TICKET_CREDITS
from tillpoints.streaming.sinks import (
    MergeOnReadSink,
    DailyUpsertSink,
    JournalSink,
    RecomputeSink,
)


class TicketPointsStream(StreamJob):
    """Credits points to members' tickets, upserting one row per ticket.

    Lines that arrive over a week late, or have no load time, are quarantined for reprocessing.
    """

    feeds = ("sales_lines",)

    MAX_LAG_DAYS = 7

    @property
    def table(self) -> DailyTable:
        """The target table of points credited per ticket."""
        return DailyTable(self.spark, f"{self.folder}/tickets", TICKET_CREDITS)

    @property
    def set_aside(self) -> JournalSink:
        """The quarantine sink for lines that arrived too late to be credited."""
        return JournalSink(self.spark, f"{self.folder}/set_aside", SALES_LINES)

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        upsert = DailyUpsertSink(self.table, f"{self.folder}/staging", self._credits)
        is_on_time = coalesce(arrival_lag_days() <= self.MAX_LAG_DAYS, lit(False))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.set_aside(batch_df.filter(~is_on_time), batch_id)
            upsert(self._credits(batch_df.filter(is_on_time)), batch_id)

        member_lines_df = plan.sales.filter(rules.is_member(self.programme))
        return member_lines_df.dropna(
            subset=["ticket_id", "ticket_total"]
        ).writeStream.foreachBatch(write_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _credits(self, df: DataFrame) -> DataFrame:
        return df.groupBy(TICKET_KEY).agg(
            F.min("customer_id").alias("customer_id"),
            F.max("ticket_total").alias("ticket_total"),
            rules.calculate_earned_points(F.max("ticket_total"), self.programme).alias(
                "ticket_points"
            ),
        )


class AccrualStream(StreamJob):
    """Keeps the accrual consistent with a batch close over all lines received so far.

    One member's line can activate a product for every ticket that day, so entries cannot be
    updated individually. Lines are journalled, and each affected chain-day partition is recomputed.
    """

    feeds = ("sales_lines",)

    @property
    def table(self) -> DailyTable:
        """The target accrual table."""
        return DailyTable(self.spark, f"{self.folder}/accrual", ACCRUAL)

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        journal = JournalSink(self.spark, f"{self.folder}/journal", SALES_LINES)
        return plan.sales.writeStream.foreachBatch(
            RecomputeSink(journal, self.table, self._accrue)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("line_count")

    def _accrue(self, lines_df: DataFrame, scope: Scope) -> DataFrame:
        return ClosePlan(
            self.inputs.replacing(sales_lines=lines_df), scope, self.programme
        ).accrual


class RedemptionMatchStream(StreamJob):
    """Matches loyalty-promotion sales to POS scans loaded within 48 hours of them.

    Both streams are aggregated to arrival ranges: the first and last load time per line key in
    each 48-hour tumbling window. This loses no matches, because rows in the same window always
    match and only the nearest endpoints matter across windows. A stream-stream join would instead
    produce every pair of duplicates and delay unmatched sales until the watermark had passed.

    Each micro-batch matches only its own line keys against their earlier arrival ranges.
    """

    feeds = ("sales_lines", "pos_lines")

    REACH_SECONDS = 48 * 3600

    @property
    def journal(self) -> JournalSink:
        """The journal of arrival ranges from both feeds."""
        return JournalSink(
            self.spark, f"{self.folder}/sightings", LINE_KEY_ARRIVALS, "shift"
        )

    @property
    def log(self) -> MergeOnReadSink:
        """The sink for each batch's match results per promotion line key. Matches are never retracted."""
        return MergeOnReadSink(
            Table(self.spark, f"{self.folder}/matches", MATCHES), self._best
        )

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self._sightings(batch_df)) as new_arrivals_df:
                history_df = self.journal.table.read_beside(new_arrivals_df).filter(
                    col("batch") < batch_id
                )
                affected_df = lookup(
                    history_df,
                    new_arrivals_df.select(LINE_KEY).distinct(),
                    LINE_KEY,
                    "left_semi",
                )
                with cached(stack(new_arrivals_df, affected_df)) as arrivals_df:
                    self.log(self._match(arrivals_df), batch_id)
                self.journal(new_arrivals_df, batch_id)

        promo_sales_df = plan.sales.filter(rules.is_loyalty_promo(self.programme))
        required_columns = [*LINE_KEY, "loaded_at"]
        events_df = stack(
            promo_sales_df.select(*required_columns, lit(True).alias("is_sale")),
            plan.scans.select(
                *required_columns, lit(False).alias("is_sale"), "points_spent"
            ),
        )
        return events_df.dropna(subset=required_columns).writeStream.foreachBatch(
            write_batch
        )

    def result(self) -> DataFrame:
        return self.log.read()

    def _slot(self, timestamp_column: str) -> Column:
        return floor(
            unix_seconds(event_time(col(timestamp_column))) / self.REACH_SECONDS
        )

    def _sightings(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy(
                *LINE_KEY, "is_sale", "points_spent", self._slot("loaded_at")
            )
            .agg(
                F.min("loaded_at").alias("first_at"),
                F.max("loaded_at").alias("last_at"),
            )
            .withColumn("shift", ticket_shift("ticket_id", self.shift_hours))
            .select(LINE_KEY_ARRIVALS.names)
        )

    def _match(self, arrivals_df: DataFrame) -> DataFrame:
        """Collect sales into one row per key, with a time span per window, and match scans to it."""
        spans = collect_list(struct("first_at", "last_at")).alias("spans")
        sales_df = (
            arrivals_df.filter("is_sale")
            .groupBy(*LINE_KEY, self._slot("first_at"))
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .groupBy(LINE_KEY)
            .agg(spans)
        )

        def is_within_tolerance(sale_span: Column) -> Column:
            seconds_after = seconds_between(sale_span.last_at, "first_at")
            seconds_before = seconds_between("last_at", sale_span.first_at)
            return greatest(seconds_after, seconds_before) <= self.REACH_SECONDS

        scans_df = lookup(
            arrivals_df.filter(~col("is_sale")), sales_df, LINE_KEY, "inner"
        )
        matched_df = scans_df.filter(exists("spans", is_within_tolerance)).withColumn(
            "is_confirmed", lit(1)
        )
        return self._best(
            stack(sales_df.withColumn("is_confirmed", lit(0)), matched_df)
        )

    @staticmethod
    def _best(matches_df: DataFrame) -> DataFrame:
        value_columns = ("is_confirmed", "points_spent")
        return matches_df.groupBy(LINE_KEY).agg(
            *(F.max(name).alias(name) for name in value_columns)
        )
