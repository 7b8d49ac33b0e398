"""Tables bucketed and sorted by key, so joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillpoints.sources import files, schemas


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table hashed by ``keys`` into ``buckets`` buckets, with each file sorted.

    Spark reads bucketing metadata only from the catalog, so the folder is registered as an
    external table on first use in each session. A persistent catalog is not required.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    buckets: int

    def read(self) -> DataFrame:
        """The rows stored now, partitioned by bucket."""
        table_name = self._registered()
        self.spark.catalog.refreshTable(table_name)
        return self.spark.read.table(table_name)

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by bucket, so grouping by the keys needs no further shuffle."""
        return df.repartition(self.buckets, *self.keys)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing at most one file per bucket. Only the new rows are shuffled."""
        validated = schemas.require_exact_schema(df, self.schema, self.path)
        self.by_bucket(validated).write.insertInto(self._registered())

    def _registered(self) -> str:
        table_name = f"buckets_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}"
        keys = ", ".join(self.keys)
        location = files.ensure_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets:d} BUCKETS"
            " LOCATION {location}",
            location=location,
        )
        return table_name
