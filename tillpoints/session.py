"""Spark session setup and helpers for storing intermediate results in a shared folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A strategy for persisting a reused DataFrame: `materialize`, `as_table` or `caching`.
Materializer = Callable[[DataFrame], DataFrame]

# Active `setting` overrides: (session, key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets Spark skip the sort when a bucket consists of a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state grows with the number of members, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single close generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tillpoints", **settings: str) -> SparkSession:
    """Build a session with the library's defaults; master and sizing come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )
    context = spark.sparkContext
    if context.master.startswith("local") and not context.getConf().contains(
        _PARTITIONS_SETTING
    ):
        spark.conf.set(_PARTITIONS_SETTING, context.defaultParallelism)
    return spark


def local_session(cores: int = 8, **settings: str) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        # Listing a local folder on the driver is faster than launching a job to list it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Small tasks would otherwise spend much of their time zeroing 64 MB pages.
        "spark.buffer.pageSize": "4m",
    }
    return build_session(**(local_settings | settings))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value until this context and any overlapping ones have exited."""
    with _conf_overrides_lock:
        ref_count, original = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        spark.conf.set(key, value)
        _conf_overrides[spark, key] = ref_count + 1, original
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or posixpath.dirname(
        checkpoint_dir or ""
    )
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillpoints-")
    folder = folder.rstrip("/")
    # Spark checkpoints into a subfolder and only reads the setting at startup.
    if not posixpath.dirname(checkpoint_dir or "").endswith(
        folder.rpartition("://")[2]
    ):
        context.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet for accurate size statistics and column pruning.

    A checkpoint inherits its source plan's size estimate, which each subsequent join multiplies.
    """
    folder = new_temp_path(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches DataFrames, and unpersist them all on exit."""
    with ExitStack() as exit_stack:
        yield lambda rows: exit_stack.enter_context(cached(rows))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
