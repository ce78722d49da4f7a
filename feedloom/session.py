"""Spark session configuration and concurrent job execution."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Runtime settings that the query plans are tuned for. None of them affects results.
DEFAULT_SPARK_CONF = {
    # Stop time deduplication reuses the partitioning from the join with trips, which avoids shuffling the
    # largest table again. This lets AQE add that shuffle anyway when a join key is skewed.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The streaming state of previously seen stop times would not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Timetables compress by more than 10x. Estimated from file size alone, stop_times would look smaller than
    # the measured in-memory size of stops, and Spark would broadcast the wrong side of the join.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # For the same reason, even a few megabytes of Parquet should be split across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

MAX_CONCURRENT_JOBS = 12

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# On a cluster, some executors may not have started yet when the session is configured.
_MIN_LISTING_PARALLELISM = 64

_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=VFORK"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SPARK_CONF`` and parallelism defaults without overriding existing session settings."""
    cores = spark.sparkContext.defaultParallelism
    # File listing runs one task per folder, up to 10,000, and task startup costs far more than listing a feed folder.
    sizing_conf = {
        _LISTING_PARALLELISM_KEY: str(
            cores if is_local(spark) else max(cores, _MIN_LISTING_PARALLELISM)
        )
    }
    if is_local(spark):
        # Streaming keeps one state store per shuffle partition, and Spark's default is sized for a cluster.
        sizing_conf["spark.sql.shuffle.partitions"] = str(cores)
    for key, value in (DEFAULT_SPARK_CONF | sizing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned_for_now(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, without overriding existing session settings."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("feedloom")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of every expression makes plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single run generates more classes than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Without its native library, Hadoop spawns a process per local file and folder. vfork has the least overhead.
        .config(
            map=(
                {"spark.driver.defaultJavaOptions": _VFORK_JVM_OPTION}
                if sys.platform == "linux"
                else {}
            )
        )
        .config(map=settings or {})
    )
    return apply_default_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cluster cores, for inputs whose size does not reflect their processing cost."""
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
        ),
        *keys
    )


def together(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so stragglers overlap with other work, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
