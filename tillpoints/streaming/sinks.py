"""Idempotent sinks that give exactly-once output even if Spark replays a micro-batch on restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from tillpoints.operators.partitions import limit_scan_partition_size
from tillpoints.scope import Scope
from tillpoints.session import cached
from tillpoints.sources import files
from tillpoints.sources.tables import DailyTable, Table

# A schema-preserving, associative aggregation: merging incrementally gives the same result.
Merge = Callable[[DataFrame], DataFrame]


class JournalSink:
    """Writes rows partitioned by chain, day and batch, so a replay overwrites its own partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *subpartition_columns: str,
    ):
        journal_schema = StructType([*schema, StructField("batch", IntegerType())])
        self.table = DailyTable(
            spark, path, journal_schema, subfolders=(*subpartition_columns, "batch")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.overwrite_days(batch.withColumn("batch", lit(batch_id)))


@dataclass(frozen=True)
class RecomputeSink:
    """Journals each batch and recomputes the affected chain-day partitions from all their rows.

    Use this when a single late row can change any result for its day.
    """

    journal: JournalSink
    table: DailyTable
    derive: Callable[[DataFrame, Scope], DataFrame]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Read the batch twice, because caching it would use the memory needed to sort it.
        self.journal(batch, batch_id)
        affected_scope = self.table.days_of(batch)
        with limit_scan_partition_size(self.table.spark):
            self.table.overwrite_days(
                self.derive(
                    self.journal.table.read_days(affected_scope), affected_scope
                )
            )


@dataclass(frozen=True)
class DailyUpsertSink:
    """Upserts each batch into a daily table, rewriting only the affected partitions.

    Merged rows are staged before they are published. A replayed batch only republishes the staged
    rows, so an interrupted publish cannot lose or duplicate existing rows.
    """

    table: DailyTable
    staging_path: str
    merge: Merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.table.spark
        staging_table = Table(
            spark, f"{self.staging_path}/batch={batch_id}", self.table.schema
        )
        if not (
            files.is_complete(spark, self.staging_path)
            and files.exists(spark, staging_table.path)
        ):
            with cached(batch):
                self._stage(self.table.read_beside(batch).unionByName(batch), batch_id)
        self.table.overwrite_days(staging_table.read())

    def _stage(self, df: DataFrame, batch_id: int) -> None:
        merged_df = self.merge(df).withColumn("batch", lit(batch_id))
        writer = merged_df.write.options(
            partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self.staging_path, mode="overwrite", partitionBy="batch")


@dataclass(frozen=True)
class DailyAppendSink:
    """Appends each batch to a daily table in its partition layout, without reading existing rows.

    Each batch is written once to a staging directory, and its files are then moved into the table.
    If staging is already complete, a replayed batch moves only the remaining files.
    """

    table: DailyTable
    staging_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staging_table = replace(
            self.table, path=f"{self.staging_path}/batch={batch_id}"
        )
        if not files.is_complete(staging_table.spark, staging_table.path):
            staging_table.replace(batch)
        files.publish(staging_table.spark, staging_table.path, self.table.path)


@dataclass(frozen=True)
class MergeOnReadSink:
    """Writes each batch to its own partition and merges the partitions on read.

    A regular write processes only the batch's rows. Every ``fold_every`` batches, the batch is
    compacted with all earlier ones, so reads never scan more than that many partitions.
    """

    table: Table
    merge: Merge
    fold_every: int = 50

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.fold_every == 0:
            previous_ids = [
                stored_id
                for stored_id in self._stored_batches()
                if stored_id < batch_id
            ]
            batch = self.merge(self._rows(previous_ids).unionByName(batch))
        Table(self.table.spark, self._folder(batch_id), self.table.schema).replace(
            batch
        )

    def read(self) -> DataFrame:
        """Return the merged result of all batches written so far."""
        return self.merge(self._rows(self._stored_batches()))

    def _folder(self, batch_id: int) -> str:
        return f"{self.table.path}/batch={batch_id}"

    def _stored_batches(self) -> list[int]:
        return sorted(
            map(
                int,
                files.list_partition_values(self.table.spark, self.table.path, "batch"),
            )
        )

    def _rows(self, batch_ids: list[int]) -> DataFrame:
        partition_paths = []
        for batch_id in reversed(batch_ids):
            if files.is_complete(self.table.spark, self._folder(batch_id)):
                partition_paths.append(self._folder(batch_id))
                if batch_id % self.fold_every == 0:
                    break
        return self.table.read_folders(partition_paths)
