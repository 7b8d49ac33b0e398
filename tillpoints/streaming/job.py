"""Base class for streaming jobs, and a helper to replay stored tables through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillpoints.operators.joins import stack
from tillpoints.operators.partitions import limit_scan_partition_size
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.session import new_temp_path
from tillpoints.sources import files, schemas
from tillpoints.sources.inputs import Inputs, MissingSourceError


class StreamJob(ABC):
    """A job that consumes ``feeds`` and stores its tables and checkpoint under ``folder``.

    A feed is a directory ``<landing_path>/<name>`` where Parquet files arrive. All other inputs
    are static. A job started with the same ``folder`` as a previous run resumes from its checkpoint.
    """

    feeds: ClassVar[tuple[str, ...]]

    # Jobs that look up stored tickets partition them into shifts of this many hours, and each
    # micro-batch reads only its own shifts. Shorter shifts scan less data but create more files.
    # Do not change this value after a job's first run.
    shift_hours: ClassVar[int] = 6

    def __init__(
        self, inputs: Inputs, folder: str, programme: Programme = DEFAULT_PROGRAMME
    ):
        if programme.ignore_case:
            raise ValueError(
                "a stream keeps its state by exact keys, so it cannot ignore case"
            )
        self.spark = inputs.spark
        self.inputs = inputs
        self.folder = folder
        self.programme = programme

    @abstractmethod
    def writer(self, plan: ClosePlan) -> DataStreamWriter:
        """Build the job's query and sink from a close plan whose feeds are streaming DataFrames."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, landing_path: str, max_files: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query, reading at most ``max_files`` files per feed in each micro-batch."""
        for name in self.feeds:
            if not files.exists(self.spark, f"{landing_path}/{name}"):
                raise MissingSourceError(f"{landing_path} has no folder {name}")
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        streams = {
            name: self.spark.readStream.load(
                f"{landing_path}/{name}", "parquet", schemas.INPUTS[name], **options
            )
            for name in self.feeds
        }
        writer = self.writer(
            ClosePlan(self.inputs.replacing(**streams), programme=self.programme)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, landing_path: str, max_files: int | None = None) -> None:
        """Process all available files, then stop."""
        with limit_scan_partition_size(self.spark):
            self.start(landing_path, max_files, availableNow=True).awaitTermination()


def _arrival_day(df: DataFrame) -> Column:
    return col("loaded_at").cast("date") if "loaded_at" in df.columns else col("day")


def replay(job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Build a job's tables by replaying its stored feeds in batches, in arrival order.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    feeds = {name: job.inputs.raw(name) for name in job.feeds}
    arrivals_df = stack(
        *(df.select(_arrival_day(df).alias("arrival")) for df in feeds.values())
    )
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        arrivals_df.agg(percentile_approx("arrival", quantiles, 100)).first()[0] or []
    )[1:]

    landing_path = new_temp_path(job.spark, "landing")
    for start, end in pairwise([None, *boundaries, None]):
        for name, df in feeds.items():
            if start is not None:
                df = df.filter(_arrival_day(df) >= start)
            if end is not None:
                df = df.filter(_arrival_day(df).isNull() | (_arrival_day(df) < end))
            with limit_scan_partition_size(job.spark):
                df.write.parquet(
                    f"{landing_path}/{name}", mode="append", compression="zstd"
                )
        job.catch_up(landing_path)
    return job.result()
