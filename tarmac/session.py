"""Spark configuration: CLI session defaults and temporary settings for individual steps."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Type casting costs more than reading, so even a nightly batch of a few MB should use all cores.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "1m"}
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
_BOUNDED_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MIN_LISTING_TASKS = 16
_ROWS_PER_TASK = 500_000

# Results never depend on these settings; the library runs in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **_SMALL_SPLIT_SETTINGS,
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Late-arriving records are never dropped, so streaming state is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tarmac")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def maximize_read_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent Spark from reading a small input in a single task."""
    return preferring(spark, _SMALL_SPLIT_SETTINGS)


def maximize_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent Spark from coalescing a small input or shuffle into a single task.

    Byte size underestimates the cost of writing hundreds of partitions or of a join that fans out.
    """
    return preferring(spark, _SMALL_SPLIT_SETTINGS | _SMALL_TASK_SETTINGS)


def limit_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition size so that tasks can group or sort flights without spilling."""
    return preferring(spark, _SMALL_SPLIT_SETTINGS | _BOUNDED_PARTITION_SETTINGS)


def combine_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack thousands of small files into each read task instead of a few dozen."""
    return preferring(spark, _SMALL_FILE_SETTINGS)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """List directories with one task per core instead of one task per directory."""
    num_tasks = str(max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism))
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def enable_concurrent_writers(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Let each task write to ``folders`` partitions concurrently to avoid sorting and spilling."""
    return preferring(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    )


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a step's shuffle files when it ends instead of waiting for garbage collection."""
    return preferring(spark, _SHUFFLE_CLEANUP_SETTINGS)


def session_for_row_count(spark: SparkSession, rows: int) -> SparkSession:
    """Return a session based on ``spark`` that bounds task size for an input of ``rows`` rows.

    Spark sizes tasks by compressed bytes, but a flight record is 20 times larger in memory.
    Unlike with `preferring`, the settings still apply to DataFrames that are evaluated later.
    """
    num_tasks = math.ceil(rows / _ROWS_PER_TASK)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return spark
    current_settings = spark.conf.getAll
    partition_counts = {
        "spark.sql.files.minPartitionNum": current_settings.get(
            "spark.sql.files.minPartitionNum", 1
        ),
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    overrides = {
        key: str(max(num_tasks, int(count))) for key, count in partition_counts.items()
    }
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        **current_settings,
        **overrides,
    }
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
