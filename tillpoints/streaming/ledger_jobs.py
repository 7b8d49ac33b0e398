"""Streaming jobs that consume posted ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by
from pyspark.sql.streaming import DataStreamWriter

from tillpoints.functions.money import MILLI_TYPE, total
from tillpoints.operators.joins import join_calendar
from tillpoints.operators.ledger import fact_rows
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.sources.tables import DailyTable, Table, Warehouse
from tillpoints.streaming.job import StreamJob
from tillpoints.streaming.schemas import POSTED_BALANCES
from tillpoints.streaming.sinks import MergeOnReadSink, DailyAppendSink


class BalancesStream(StreamJob):
    """Maintains each member's posted balance. Identical entries are not deduplicated.

    Balances never expire, so the state holds one row per member and there is no watermark. Each
    micro-batch writes only the balances it updated.
    """

    feeds = ("ledger_history",)

    @property
    def log(self) -> MergeOnReadSink:
        """The sink for balance updates. Reads return the latest balance per member."""
        return MergeOnReadSink(
            Table(self.spark, f"{self.folder}/balances", POSTED_BALANCES), self._latest
        )

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        accrued = total("points_accrued", MILLI_TYPE)
        redeemed = total("points_redeemed")
        balances_df = (
            plan.inputs.raw("ledger_history")
            .filter(col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                count("*").alias("entry_count"),
                accrued.alias("points_accrued"),
                redeemed.alias("points_redeemed"),
                (accrued - redeemed).cast(MILLI_TYPE).alias("balance"),
                F.max("day").alias("last_day"),
            )
        )
        return balances_df.writeStream.outputMode("update").foreachBatch(self.log)

    def result(self) -> DataFrame:
        return self.log.read()

    @staticmethod
    def _latest(balances_df: DataFrame) -> DataFrame:
        value_columns = balances_df.drop("customer_id").columns
        latest_values = (
            max_by(name, "entry_count").alias(name) for name in value_columns
        )
        return balances_df.groupBy("customer_id").agg(*latest_values)


class FactStream(StreamJob):
    """Appends each new ledger entry exactly once to the warehouse fact table in the job's folder."""

    feeds = ("ledger_history",)

    @property
    def table(self) -> DailyTable:
        """The target fact table."""
        return Warehouse(self.spark, self.folder).fact

    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        entries_df = join_calendar(plan.inputs.raw("ledger_history"), plan.days)
        fact_df = fact_rows(
            entries_df, plan.inputs.raw("dim_store"), plan.inputs.raw("dim_product")
        )
        return fact_df.writeStream.foreachBatch(
            DailyAppendSink(self.table, f"{self.folder}/staging")
        )

    def result(self) -> DataFrame:
        return self.table.read()
