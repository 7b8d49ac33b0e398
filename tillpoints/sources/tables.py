"""Schema-enforced Parquet tables and the warehouse that close runs write to."""

from __future__ import annotations

import json
import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    lit,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import StructType

from tillpoints.functions.collation import remove_collation
from tillpoints.operators.partitions import limit_scan_partition_size
from tillpoints.scope import ChainDay, Scope
from tillpoints.session import create_literal_df
from tillpoints.sources import files, schemas
from tillpoints.sources.inputs import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A Parquet directory that enforces its schema on write and reads as empty until written."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.read_folders(
            [self.path] if files.exists(self.spark, self.path) else []
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )
        self._written()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        with limit_scan_partition_size(self.spark):
            self._writer(df).save(mode="append")
        self._written()

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read only the given directories of the table."""
        if not folders:
            return create_literal_df(self.spark, [], self.schema.simpleString())
        # Without an explicit schema, the partition chain_code=01 would be inferred as integer 1.
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def _checked(self, df: DataFrame) -> DataFrame:
        return schemas.require_exact_schema(
            remove_collation(df), self.schema, self.path
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._checked(df).write.format("parquet")
        return writer.options(
            path=self.path, compression="zstd", **files.SUCCESS_MARKER_OPTIONS
        )

    def _written(self) -> None:
        """Post-write hook for subclasses. A no-op for path-based tables."""


@dataclass(frozen=True)
class DailyTable(Table):
    """A table partitioned by chain and day, whose partitions can be overwritten individually.

    Attributes:
        subfolders: Additional partition columns below the day level.
        rebalance: Shuffle before writing, so a small partition produces one file and a large one
            is split across tasks. Not needed for data read directly from another daily table.
    """

    day_column: str = "day"
    subfolders: tuple[str, ...] = ()
    rebalance: bool = True

    def read_days(self, scope: Scope) -> DataFrame:
        """Read the partitions in ``scope`` without listing the files of other partitions."""
        return self.read_folders(
            [self._folder(*key) for key in self._stored_days(scope)]
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read partitions matching ``df`` on chain, day and any subpartition columns it has."""
        subpartition_cols = [
            column for column in self.subfolders if column in df.columns
        ]
        partition_key = concat_ws(
            "/", "chain_code", self.day_column, *subpartition_cols
        )
        partitions = (
            df.select("chain_code", self.day_column, partition_key).distinct().collect()
        )
        partition_keys = split(lit(",".join(key for _, _, key in partitions)), ",")
        existing_df = self.read_days(
            Scope.of(partition[:2] for partition in partitions)
        )
        return existing_df.filter(array_contains(partition_keys, partition_key))

    def days_of(self, df: DataFrame) -> Scope:
        """Return the distinct chain-days in ``df``, collecting only one row per partition."""
        return Scope.of(df.select("chain_code", self.day_column).distinct().collect())

    def replace_days(
        self, df: DataFrame, scope: Scope, calendar: DataFrame | None = None
    ) -> None:
        """Overwrite the chain-day partitions in ``scope`` with ``df``, leaving others untouched.

        An existing partition with no new rows is cleared, unless ``calendar`` is given and does
        not contain its day.

        An out-of-scope row fails the write before anything is overwritten. If the scope already
        has data, ``df`` is evaluated twice, so it should be read from storage or materialized.
        """
        days_to_clear = set(self._stored_days(scope))
        if days_to_clear and calendar is not None:
            calendar_days = {
                row.day for row in calendar.filter(scope.day_filter()).collect()
            }
            days_to_clear = {
                (chain, day) for chain, day in days_to_clear if day in calendar_days
            }
        if days_to_clear:
            days_to_clear -= self.days_of(self._checked(df)).chain_days
        scope_error = raise_error(
            f"a row for {self.path} lies outside the days being replaced"
        )
        day = when(scope.row_filter(self.day_column), col(self.day_column)).otherwise(
            scope_error
        )
        self.overwrite_days(self._checked(df).withColumn(self.day_column, day))
        for chain_day in sorted(days_to_clear):
            empty_df = self.read_folders([]).drop("chain_code", self.day_column)
            empty_df.write.parquet(self._folder(*chain_day), mode="overwrite")
        if days_to_clear:
            self._written()

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )
        self._written()

    def rewrite_days(self, df: DataFrame) -> None:
        """Run `overwrite_days` safely when the target partitions are the only source of ``df``.

        The data is first staged next to the table. If publishing is interrupted,
        `finish_rewrite` completes it, so call that before reading or writing the table again.
        """
        staging = self._staged(self._last_rewrite() + 1)
        staging.replace(df)
        self._publish(staging)
        # Truncate the staging table so it does not retain IDs that a later erasure removes.
        staging.replace(staging.read_folders([]))

    def finish_rewrite(self) -> None:
        """Publish any fully staged data from an interrupted run, keeping the staging files."""
        staging = self._staged(self._last_rewrite())
        if files.is_complete(self.spark, staging.path) and self._publish(staging):
            log.warning(
                "finished a stopped rewrite; %s names members and can go", staging.path
            )

    def _publish(self, staging: Table) -> bool:
        """Publish the staged partitions and return True, or return False if already published."""
        marker = f"{posixpath.dirname(staging.path)}/_PUBLISHED"
        is_pending = not files.exists(self.spark, marker)
        if is_pending:
            self.overwrite_days(staging.read())
            files.mark(self.spark, marker)
        return is_pending

    def _last_rewrite(self) -> int:
        numbers = files.list_partition_values(
            self.spark, f"{self.path}_rewrites", "number"
        )
        return max(map(int, numbers), default=0)

    def _staged(self, number: int) -> Table:
        return Table(
            self.spark, f"{self.path}_rewrites/number={number}/rows", self.schema
        )

    def _folder(self, chain_code: str, day: int) -> str:
        return f"{self.path}/chain_code={chain_code}/{self.day_column}={day}"

    def _stored_days(self, scope: Scope) -> list[ChainDay]:
        chain_days = []
        for chain_code in scope.chain_codes:
            folder = f"{self.path}/chain_code={chain_code}"
            days = map(
                int, files.list_partition_values(self.spark, folder, self.day_column)
            )
            chain_days += [
                (chain_code, day) for day in days if scope.covers(chain_code, day)
            ]
        return chain_days

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = ["chain_code", self.day_column, *self.subfolders]
        if self.rebalance:
            df = self._checked(df).hint("rebalance", *partition_cols)
        return super()._writer(df).partitionBy(partition_cols)


@dataclass(frozen=True, kw_only=True)
class CatalogTable(DailyTable):
    """A daily table read from the catalog by ``name``. Each write syncs its partition metadata."""

    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, schema: StructType, day_column: str
    ) -> CatalogTable:
        """Open or create the table. Raise if its schema, format or partitioning does not match."""
        name = source.location
        partition_cols = ["chain_code", day_column]
        if not spark.catalog.tableExists(name):
            empty_df = create_literal_df(spark, [], schema.simpleString())
            empty_df.write.saveAsTable(
                name, "parquet", partitionBy=partition_cols, **source.options
            )
        describe_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", [name])
        metadata = json.loads(describe_df.first()[0])
        layout = metadata.get("provider", "").lower(), metadata.get("partition_columns")
        if layout != ("parquet", partition_cols):
            raise schemas.SchemaError(
                f"{name} must be a Parquet table partitioned by {partition_cols}"
            )
        schemas.require_exact_schema(spark.read.table(name), schema, name)
        return cls(spark, metadata["location"], schema, day_column, name=name)

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name).select(self.schema.names)

    def _written(self) -> None:
        self.spark.sql("REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [self.name])


class Warehouse:
    """The output tables of close runs, under one root directory.

    The ledger and fact tables retain every closed day. The others hold only the latest run.
    ``fact`` overrides the fact table's location with another Parquet path or a catalog table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fact: Source | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.snapshot = Table(spark, f"{folder}/pos_snapshot", schemas.SNAPSHOT)
        self.accrual = Table(spark, f"{folder}/accrual", schemas.ACCRUAL)
        self.redemption = Table(spark, f"{folder}/redemption", schemas.REDEMPTION)
        self.day_totals = Table(spark, f"{folder}/day_totals", schemas.DAY_TOTALS)
        self.audit = Table(spark, f"{folder}/audit", schemas.AUDIT)
        self.ledger = DailyTable(spark, f"{folder}/ledger", schemas.LEDGER)
        fact = fact or Source(f"{folder}/fact")
        if fact.format == "parquet":
            self.fact = DailyTable(spark, fact.location, schemas.FACT, "day_key")
        elif fact.format == "table":
            self.fact = CatalogTable.open(spark, fact, schemas.FACT, "day_key")
        else:
            raise ValueError(
                f"a fact is kept as parquet or as a table, not as {fact.format}"
            )
