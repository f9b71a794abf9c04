"""SparkSession configuration and concurrent execution of Spark actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10
OPEN_FILES_PER_TASK = 64

# A feed row takes about 7 bytes in Parquet and 200 in a sort, so Spark's default 128 MB split needs gigabytes to sort.
SCAN_TASK_BYTES = 8 * 1024 * 1024

# Parquet writer options. A scan cannot split a row group, so row groups must not exceed the split size.
SPLITTABLE_PARQUET = {"parquet.block.size": str(SCAN_TASK_BYTES)}

# Lower the estimated file open cost along with the split size, or each small file would get its own task.
_SCAN_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SCAN_TASK_BYTES,
    "spark.sql.files.openCostInBytes": 128 * 1024,
}
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# A shuffled row takes 13 to 45 bytes, so this holds at most about as many rows as a scan task. Spark defaults to 64 MB.
SHUFFLE_TASK_BYTES = 16 * 1024 * 1024
_SHUFFLE_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_TASK_BYTES,
    # By default, Spark only splits a skewed join partition once it exceeds 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
    * SHUFFLE_TASK_BYTES,
}

# A shuffle creates one block per scan task and partition. Callers must configure higher partition counts explicitly.
MAX_SHUFFLE_PARTITIONS = 4096

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# When set, adaptive query execution (AQE) uses this instead of `spark.sql.shuffle.partitions`.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_PARTITIONS_LOCK = Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join and output partitions, and controls output file sizes.
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Reduce planning overhead for jobs with many small steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings, tuned so that inputs of a few megabytes still use every core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName("wardscore")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization in a caller's session even if it adds a shuffle, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def limit_scan_task_size(spark: SparkSession) -> None:
    """Cap the bytes scanned per task to bound the rows it sorts or aggregates. Lower existing settings are preserved.

    The limit is session-wide and only applied when a DataFrame is executed, so the previous value is not restored.
    """
    _cap_size_settings(spark, _SCAN_LIMITS)


def limit_shuffle_task_size(spark: SparkSession, table_bytes: int) -> None:
    """Configure one shuffle partition per `SCAN_TASK_BYTES` of the input table. A higher existing count is preserved.

    AQE coalesces small partitions but never splits aggregation partitions, so with a fixed partition count
    the rows sorted per task would grow with the table. Coalescing is capped at `SHUFFLE_TASK_BYTES` so that
    it does not recreate large tasks. As with the scan limit, the previous values are not restored.
    """
    _cap_size_settings(spark, _SHUFFLE_LIMITS)
    required_partitions = min(
        math.ceil(table_bytes / SCAN_TASK_BYTES), MAX_SHUFFLE_PARTITIONS
    )
    with _SHUFFLE_PARTITIONS_LOCK:
        if required_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, required_partitions)
        initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        if initial_partitions is not None and required_partitions > int(
            initial_partitions
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


def _cap_size_settings(spark: SparkSession, limits: Mapping[str, int]) -> None:
    for key, limit in limits.items():
        if _parse_byte_size(spark.conf.get(key)) > limit:
            spark.conf.set(key, limit)


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as '4194304b', '16m' or '128MB' into a number of bytes."""
    text = size.strip().lower().removesuffix("b")
    return (
        int(text)
        if text.isdigit()
        else int(text[:-1]) * 1024 ** ("kmgtp".index(text[-1]) + 1)
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting. A stream started within the context keeps the override."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so tasks keep a file open per partition instead of sorting.

    A task that reaches `OPEN_FILES_PER_TASK` partitions falls back to sorting its remaining rows by partition.
    """
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
