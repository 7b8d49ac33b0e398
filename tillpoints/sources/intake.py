"""Ingest external files, storing valid records as typed rows and quarantining the rest."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.types import StructType

from tillpoints.operators.partitions import limit_scan_partition_size
from tillpoints.session import create_literal_df
from tillpoints.sources import files, schemas
from tillpoints.sources.schemas import INT, TEXT
from tillpoints.sources.text_files import DIAGNOSTICS_SCHEMA

ACCEPTED, QUARANTINED = "accepted", "quarantined"

_PARTITION_SCHEMA = schemas.schema_of(delivery=TEXT, attempt=INT, status=TEXT)
_ADMITTED_MARKER = "_ADMITTED"


class RejectedDeliveryError(ValueError):
    """Raised when a delivery has too many corrupt records for the rest to be trusted."""


class DeliveryResult(NamedTuple):
    """Accepted and quarantined record counts, which sum to the delivery's total."""

    accepted: int
    quarantined: int


class Intake:
    """The ingested deliveries of one input, stored as Parquet under ``<folder>/<name>``.

    A delivery becomes visible once it is fully written and marked as admitted. Re-ingesting it,
    for example with corrected files, supersedes the earlier attempt. Stored data is immutable, so
    an interrupted or rejected attempt leaves the previous state intact. Other jobs read the
    accepted rows through ``Source(folder, "intake")``.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark = spark
        self.path = f"{folder}/{name}"
        self.schema = schemas.INPUTS[name]

    def take_in(
        self, records_df: DataFrame, delivery: str, max_bad_share: float = 1.0
    ) -> DeliveryResult:
        """Ingest a delivery from the output of `Source.records`, parsing each record once.

        Raises:
            RejectedDeliveryError: The fraction of corrupt records exceeds ``max_bad_share``. No
                records are accepted, and the message gives the path of the quarantined ones.
        """
        if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
            raise ValueError(
                f"a delivery's name has letters, digits and ._- only: {delivery!r}"
            )
        attempt_path = self._folder(
            delivery, max(self._attempts(delivery), default=0) + 1
        )
        is_valid = isnull("reason")
        observation = Observation()
        df = records_df.withColumn(
            "status", when(is_valid, ACCEPTED).otherwise(QUARANTINED)
        )
        metrics = count_if(is_valid).alias(ACCEPTED), count_if(~is_valid).alias(
            QUARANTINED
        )
        writer = df.observe(observation, *metrics).write.partitionBy("status")
        with limit_scan_partition_size(self.spark):
            writer.parquet(attempt_path, compression="zstd")

        result = DeliveryResult(**observation.get)
        if result.quarantined > max_bad_share * sum(result):
            raise RejectedDeliveryError(
                f"{result.quarantined} of the {sum(result)} records of {delivery} are unreadable;"
                f" see {attempt_path}/status={QUARANTINED}"
            )
        files.mark(self.spark, f"{attempt_path}/{_ADMITTED_MARKER}")
        return result

    def records(self) -> DataFrame:
        """Read each delivery's latest admitted attempt, including ``delivery`` and ``status``."""
        schema = StructType([*self.schema, *DIAGNOSTICS_SCHEMA, *_PARTITION_SCHEMA])
        deliveries = files.list_partition_values(self.spark, self.path, "delivery")
        paths = list(filter(None, map(self._latest_admitted, deliveries)))
        if not paths:
            return create_literal_df(self.spark, [], schema.simpleString())
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def accepted(self) -> DataFrame:
        """Return the valid records with the input's declared schema."""
        return (
            self.records().filter(col("status") == ACCEPTED).select(self.schema.names)
        )

    def quarantine(self) -> DataFrame:
        """Return each corrupt ``record`` with its delivery, file, reason and any bad columns."""
        quarantined_df = self.records().filter(col("status") == QUARANTINED)
        return quarantined_df.select("delivery", *DIAGNOSTICS_SCHEMA.names)

    def summary(self) -> DataFrame:
        """Count records by delivery, file and outcome."""
        grouped = self.records().groupBy(
            "delivery", "file", "status", "reason", "bad_columns"
        )
        return grouped.agg(count("*").alias("record_count"))

    def _folder(self, delivery: str, attempt: int) -> str:
        return f"{self.path}/delivery={delivery}/attempt={attempt}"

    def _attempts(self, delivery: str) -> list[int]:
        attempts = files.list_partition_values(
            self.spark, f"{self.path}/delivery={delivery}", "attempt"
        )
        return sorted(map(int, attempts), reverse=True)

    def _latest_admitted(self, delivery: str) -> str | None:
        paths = (
            self._folder(delivery, attempt) for attempt in self._attempts(delivery)
        )
        return next(
            (p for p in paths if files.exists(self.spark, f"{p}/{_ADMITTED_MARKER}")),
            None,
        )
