"""Repartition a feed once, by ticket, into partitions whose size does not grow with the feed.

Nearly every feed row is a distinct line, so partial aggregation before the shuffle saves nothing.
It also loads a whole input split into a hash table and separates a ticket's rows, which compress
well only when adjacent. Rows are therefore shuffled unaggregated, and every later step that groups
by ticket reuses that partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, isnull, when

from tillpoints.operators.keys import LINE_KEY, TICKET_KEY
from tillpoints.session import setting, get_shuffle_partitions

# On-disk feed bytes per task. The same data takes about 20 times as much space in a hash table.
TASK_BYTES_SETTING = "spark.tillpoints.feedBytesPerTask"
_DEFAULT_TASK_BYTES = 4 * 1024 * 1024

# A scan task that only sorts or shuffles its rows can hold this multiple of the per-task bytes.
_TASKS_PER_SCAN = 8

# A run may filter out most of what it reads, so only the session's config can raise this cap.
_MAX_TASKS = 20_000

# A function that repartitions rows before an aggregation, such as `by_store_ticket`.
Partitioner = Callable[[DataFrame], DataFrame]


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps file scan partitions at a size that fits in task memory.

    A task buffers its whole input if it writes partitioned output or shuffles to more than 200
    partitions. Spark's default 128 MB of Parquet expands to about 2 GB, which would spill to disk.
    """
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    max_bytes = min(configured_bytes, _TASKS_PER_SCAN * _get_task_bytes(spark))
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(max_bytes))


def find_file_scans(rows: DataFrame) -> list:
    """Return the file scan nodes in the physical plan of ``rows``."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    return [
        leaf
        for leaf in leaf_nodes
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    ]


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the largest file scan in ``rows``, after partition pruning."""
    spark = rows.sparkSession
    scan_bytes = max(
        (scan.selectedPartitions().totalFileSize() for scan in find_file_scans(rows)),
        default=0,
    )
    task_count = math.ceil(scan_bytes / _get_task_bytes(spark))
    return min(task_count, max(_MAX_TASKS, get_shuffle_partitions(spark)))


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by unskewed keys, using `estimate_task_count` to choose the partition count."""
    task_count = estimate_task_count(rows)
    if task_count <= 1:
        # The input is small or not file-based; let adaptive execution size the partitions.
        return rows.repartition(*keys)
    return rows.repartition(
        max(task_count, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def by_store_ticket(rows: DataFrame) -> DataFrame:
    """Repartition for any aggregation whose keys include the ticket and the store.

    Rows with a null ticket ID are distributed by store and day.
    """
    return repartition_by_keys(rows, *TICKET_KEY, "store_code")


def null_ticket_salt() -> Column:
    """Return the store code as a salt for null ticket IDs, which would otherwise cause skew."""
    return when(isnull("ticket_id"), col("store_code"))


def repartition_by_ticket(rows: DataFrame) -> DataFrame:
    """Repartition for `line_key_window` and any aggregation by ticket and `null_ticket_salt`."""
    return repartition_by_keys(rows, *TICKET_KEY, null_ticket_salt())


def line_key_window() -> WindowSpec:
    """Return a window over one product on one ticket, across stores unless the ticket ID is null."""
    return Window.partitionBy(*LINE_KEY, null_ticket_salt())
