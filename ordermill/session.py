"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Fixed at application startup. A run plans and compiles hundreds of stages, and streaming repeats
# the same ones every micro-batch, so these reduce planning overhead and reuse generated code.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless already configured on the cluster. They affect performance, never results.
SESSION_DEFAULTS = {
    # AQE splits skewed partitions. It measures skew in bytes, and repeated keys compress well.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tables are partitioned by day: use few tasks for partition discovery and all cores for writes.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use RocksDB because the streaming state for all orders does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the project defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("ordermill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def in_job_context[**P, R](spark: SparkSession, job: Callable[P, R]) -> Callable[P, R]:
    """Wrap `job` to run once on another thread with the caller's job group, tags and pool."""
    return inheritable_thread_target(spark)(job)


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` on the items concurrently, so that small tables do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(in_job_context(spark, job), item) for item in items]
    return [future.result() for future in futures]


def run_together[R](spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, call, jobs)
