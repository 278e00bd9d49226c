"""Spark session setup and concurrent execution of independent jobs in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run plans hundreds of distinct stages; the default of 100 entries would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    app_name: str = "lossbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    limit_listing_tasks(spark)
    return spark


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing parallelism to about one task per core, unless already configured.

    By default, Spark starts one task per file just to get a batch's file sizes.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, max(spark.sparkContext.defaultParallelism, 8))


def build_task_per_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings whose scans read at most one file per task."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small ones do not leave the cluster idle.

    All jobs run to completion in the caller's job group; the first failure is then raised.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
