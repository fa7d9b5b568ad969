"""SparkSession configuration for the jobs, and session-level utilities."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

STATE_STORES = "org.apache.spark.sql.execution.streaming.state"

# Adaptive query execution (AQE) sizes shuffle partitions and output files, handles skewed joins
# and picks broadcast joins from runtime statistics. The event jobs use no broadcast hints.
# Streaming state grows with the number of devices, so it is stored in RocksDB, off the heap.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, listing files on the driver is faster than a parallel listing job, small shuffles
# should still use every core, and streaming state fits on the heap.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORES}.HDFSBackedStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# IDs that are dictionary-encoded in Parquet are expanded in every row of an aggregation's hash
# table, which can therefore be ten times the size of the task's input split.
SMALL_SPLIT_BYTES = 16 << 20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session, leaving the master and resources to ``spark-submit``."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("daybook")
        .config(map=merged_settings)
        .getOrCreate()
    )


def build_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Build a local-mode session for development and tests."""
    resources = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **resources})


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original[key])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    If no checkpoint directory is configured, fall back to a subdirectory of
    ``spark.sql.warehouse.dir``, which Spark also requires to be on shared storage.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/daybook-scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/daybook-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so Spark gets fresh size statistics.

    Prefer this for join inputs: Spark broadcasts the table if it is small, without shuffling the
    other side first. A checkpoint retains its plan's size estimate. In an iterative self-join,
    each iteration squares that estimate until query planning stalls.
    """
    path = new_workspace_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_split_size(
    df: DataFrame, source: DataFrame, split_bytes: int | None = None
) -> DataFrame:
    """Like :func:`materialize_as_parquet`, but scan ``source`` in small input splits.

    Shuffles start with at least one partition per split, so more input increases the number of
    tasks rather than their size. A smaller split size or higher partition count already set on the
    session is preserved. Spark cannot split a Parquet row group, so a task reads at least one.
    """
    spark = df.sparkSession
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with changed_settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: str(
                min(configured_bytes, split_bytes or SMALL_SPLIT_BYTES)
            )
        },
    ):
        num_partitions = max(
            source.rdd.getNumPartitions(), int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        )
        with changed_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            return materialize_as_parquet(df)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
