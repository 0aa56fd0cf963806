"""Spark session setup, shared scratch storage and partition sizing."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files

Input = TypeVar("Input")
Output = TypeVar("Output")
Materializer = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_JOBS = 6

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings improve performance and resource cleanup. None is required for correctness.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Number of active :func:`defaulting` contexts that use each (session, config key) pair.
_default_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaulting(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys, and unset each key when the last context using it exits."""
    with _default_conf_lock:
        managed_keys = [
            key
            for key in defaults
            if _default_conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _default_conf_ref_counts[spark, key]:
                spark.conf.set(key, defaults[key])
            _default_conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _default_conf_lock:
            for key in managed_keys:
                _default_conf_ref_counts[spark, key] -= 1
                if not _default_conf_ref_counts[spark, key]:
                    del _default_conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each job's shuffle files on completion, to limit disk usage."""
    return defaulting(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = files.create_temp_folder(
                spark, tempfile.gettempdir(), f"shoptrail-{uuid.uuid4().hex}"
            )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    return files.create_temp_folder(
        spark, get_checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def _write_and_read(
    frame: DataFrame, path: str, options: Mapping[str, str]
) -> DataFrame:
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_as_table(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that the optimizer gets accurate size statistics.

    A checkpoint inherits its plan's size estimate. With iterative self-joins, the number of digits in that
    estimate grows exponentially until query planning stalls. ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(
        frame, f"{create_scratch_dir(frame.sparkSession, 'table')}/rows", options or {}
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`materialize_as_table` whose tables are deleted when the context exits.

    Also enables :func:`shuffle_cleanup` within the context to limit disk usage.
    """
    with (
        shuffle_cleanup(spark),
        files.temporary_folder(
            spark, get_checkpoint_root(spark), f"work-{uuid.uuid4().hex}"
        ) as work_dir,
    ):
        yield lambda frame: _write_and_read(frame, f"{work_dir}/{uuid.uuid4().hex}", {})


@contextmanager
def latest_table(spark: SparkSession) -> Iterator[Materializer]:
    """Like :func:`working_tables`, but retain only the latest table.

    Each table is deleted only after the next one is written, since that write may read from it.
    """
    with ExitStack() as stack:

        def replace_table(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(working_tables(spark))(frame)

        yield replace_table


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that Spark would under-partition based on input size."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured_partitions is not None:
        return int(configured_partitions)
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_small_scan(frame: DataFrame) -> DataFrame:
    """Repartition a small scan to parallelize expensive per-row work. Large scans and streams are unchanged."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or frame.rdd.getNumPartitions() >= cores:
        return frame
    return frame.repartition(cores)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Input], Output],
    inputs: Iterable[Input],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Output]:
    """Run independent Spark jobs on up to ``max_workers`` threads and return their results in input order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), value)
            for value in inputs
        ]
        return [future.result() for future in futures]
