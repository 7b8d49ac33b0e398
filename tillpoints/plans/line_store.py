"""Ticket lines and till scans bucketed by line key for shuffle-free joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType

from tillpoints.operators import reconcile, sales
from tillpoints.operators.keys import LINE_KEY, TICKET_LINE_COLUMNS
from tillpoints.operators.partitions import estimate_task_count
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.session import run_concurrently, get_shuffle_partitions
from tillpoints.sources import files, schemas
from tillpoints.sources.buckets import BucketedTable
from tillpoints.sources.inputs import MissingSourceError

_SCANS_SCHEMA = StructType([*schemas.SNAPSHOT, StructField("batch", schemas.INT)])
_COMPLETE_MARKER = "_COMPLETE"
_TILL_FACT_COLUMNS = [*reconcile.TILL_MEASURES, "is_valid"]


class LineStore:
    """A close's ticket ``lines``, ``promotions`` and deduplicated ``scans``, bucketed identically.

    Each table is shuffled once, on write. Matching buckets are then joined within one task, so
    enriching the lines needs no shuffle, and adding late scans processes only the new rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int, programme: Programme
    ) -> None:
        if programme.ignore_case:
            raise ValueError(
                "buckets go by exact keys, so stored lines cannot ignore case"
            )
        self.path = f"{folder}/buckets={buckets}"
        self.programme = programme

        def make_table(name: str, schema: StructType) -> BucketedTable:
            return BucketedTable(
                spark, f"{self.path}/{name}", schema, tuple(LINE_KEY), buckets
            )

        self.lines = make_table("lines", schemas.TICKET_LINES)
        self.promotions = make_table("promotions", schemas.PROMOTED_KEYS)
        self.scans = make_table("scans", _SCANS_SCHEMA)

    @classmethod
    def create(
        cls, plan: ClosePlan, folder: str, buckets: int | None = None
    ) -> LineStore:
        """Write a plan's tables to a new folder; the default bucket count scales with its sales."""
        spark = plan.inputs.spark
        if files.list_partition_values(spark, folder, "buckets"):
            raise ValueError(f"{folder} already holds lines")
        if buckets is None:
            buckets = max(
                estimate_task_count(plan.sales), get_shuffle_partitions(spark)
            )
        store = cls(spark, folder, buckets, plan.programme)
        run_concurrently(
            spark,
            lambda: store.lines.append(
                sales.ticket_lines(
                    plan.sales, plan.inactive, plan.programme, store.lines.by_bucket
                )
            ),
            lambda: store.promotions.append(plan.promoted_keys),
            lambda: store.add_scans(plan.scans, batch=0),
        )
        files.mark(spark, f"{store.path}/{_COMPLETE_MARKER}")
        return store

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, programme: Programme = DEFAULT_PROGRAMME
    ) -> LineStore:
        """Open a store that `create` wrote to ``folder``, in this or any other session."""
        for buckets in files.list_partition_values(spark, folder, "buckets"):
            store = cls(spark, folder, int(buckets), programme)
            if files.exists(spark, f"{store.path}/{_COMPLETE_MARKER}"):
                return store
        raise MissingSourceError(f"no lines have been stored in full at {folder}")

    def add_scans(self, scans: DataFrame, batch: int) -> None:
        """Append a plan's ``scans`` under a batch number. Duplicate scans do not affect results."""
        deduplicated_df = self.scans.by_bucket(scans.drop("loaded_at")).distinct()
        self.scans.append(deduplicated_df.withColumn("batch", lit(batch)))

    def enriched_lines(self) -> DataFrame:
        """Return every ticket line with its promotions and till measures from all stored scans."""
        return self._updated(self.lines.read(), self.scans.read())

    def changes(self, batch: int) -> DataFrame:
        """Return lines whose till measures or validity changed in ``batch``, with prior values."""
        scans = self.scans.read()
        lines = self.lines.read().select(TICKET_LINE_COLUMNS)
        before_cols = [col(name).alias(f"{name}_before") for name in _TILL_FACT_COLUMNS]
        before_df = self._updated(lines, scans.filter(scans.batch < batch))
        before_df = before_df.select(*TICKET_LINE_COLUMNS, *before_cols)
        after_df = self._updated(before_df, scans.filter(scans.batch <= batch))
        before_struct = struct(*(f"{name}_before" for name in _TILL_FACT_COLUMNS))
        return after_df.filter(struct(*_TILL_FACT_COLUMNS) != before_struct).select(
            *before_df.columns, *_TILL_FACT_COLUMNS
        )

    def _updated(self, lines: DataFrame, scans: DataFrame) -> DataFrame:
        return reconcile.enrich_copartitioned_lines(
            lines, self.promotions.read(), scans, self.programme
        )
