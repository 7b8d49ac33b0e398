"""The POS feed partitioned by store, so that a close reads only its own chains' files.

The feed has no chain column. The relevant partitions can only be determined from the store master,
after stripping padding and remapping codes, so a static partition filter is not possible. Instead,
Spark uses dynamic partition pruning: it evaluates the close's store join on the partition values
and skips those that do not match. This works for any join key derived from the store code alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr
from pyspark.sql.types import StructField, StructType

from tillpoints.sources import files, schemas

_STORE_CODE_COLUMN = "legacy_store_code"
_PARTITION_COLUMN = "till"

# Without a prefix, Spark would write empty store codes to the null partition, and a close remaps
# null to a real store.
_PARTITION_VALUE_PREFIX = "s"


@dataclass(frozen=True)
class StoreFeed:
    """POS rows partitioned by raw store code. Jobs read them as ``Source(path, "by_store")``."""

    spark: SparkSession
    path: str

    def append(self, pos_lines_df: DataFrame, daily: bool = False) -> None:
        """Append POS rows, splitting large stores across multiple write tasks.

        Files are sorted by day to enable data skipping on Parquet statistics. With ``daily``, the
        data is also partitioned by day, which suits stores with enough rows to fill a file a day.
        """
        if files.list_partition_values(
            self.spark, self.path, _PARTITION_COLUMN if daily else "day"
        ):
            raise ValueError(
                f"{self.path} is laid out {'without' if daily else 'with'} days"
            )
        partition_cols = ["day", _PARTITION_COLUMN] if daily else [_PARTITION_COLUMN]
        df = schemas.require_exact_schema(pos_lines_df, schemas.POS_LINES, self.path)
        keyed_df = df.withColumn(
            _PARTITION_COLUMN, concat(lit(_PARTITION_VALUE_PREFIX), _STORE_CODE_COLUMN)
        ).drop(_STORE_CODE_COLUMN)
        sorted_df = keyed_df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, "day"
        )
        sorted_df.write.partitionBy(partition_cols).parquet(self.path, mode="append")

    def read(self) -> DataFrame:
        """Read the feed, restoring the original store codes from the partition values."""
        data_fields = [
            column for column in schemas.POS_LINES if column.name != _STORE_CODE_COLUMN
        ]
        schema = StructType(
            [*data_fields, StructField(_PARTITION_COLUMN, schemas.TEXT)]
        )
        store_code = substr(_PARTITION_COLUMN, lit(len(_PARTITION_VALUE_PREFIX) + 1))
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.withColumn(_STORE_CODE_COLUMN, store_code).select(
            schemas.POS_LINES.names
        )
