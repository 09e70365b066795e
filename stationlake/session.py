"""Spark session utilities: scoped settings, shared scratch space and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning for this library's jobs. These settings don't affect results.
RECOMMENDED_SETTINGS = {
    # There are many small raw files, so pack them into tasks by size rather than by count.
    "spark.sql.files.openCostInBytes": "262144",
    # Tables are partitioned by year; listing a few hundred partitions is faster on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let micro-batches and fitting iterations reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"

# Keep splits small: an observation takes a few bytes in Parquet but over a hundred in a sort.
_SORTED_SPLIT_BYTES = 1 << 23

_lock = threading.Lock()
_saved_settings: dict[tuple[int, str], list[str | None]] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder that all executors can reach, under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="stationlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write an intermediate result to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    the actual size of the result instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings that Spark exposes only at the session level.

    If contexts overlap, the last one to exit restores the setting's original value.
    """
    session_id = spark._jsparkSession.hashCode()
    with _lock:
        for name, value in settings.items():
            _saved_settings.setdefault((session_id, name), []).append(
                spark.conf.get(name, None)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name in reversed(list(settings)):
                if (value := _saved_settings[session_id, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
                if not _saved_settings[session_id, name]:
                    del _saved_settings[session_id, name]


def use_parquet_micros(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as microseconds; the default INT96 has no statistics for data skipping."""
    return using_settings(spark, {_TIMESTAMP_TYPE_CONF: "TIMESTAMP_MICROS"})


def use_small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack small files into scan tasks by size, leaving the maximum split size unchanged.

    Spark's default file open cost is 4 MB, which would limit each task to a few raw files.
    """
    current_open_cost = (
        spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    open_cost = min(current_open_cost, int(RECOMMENDED_SETTINGS[_OPEN_COST_CONF]))
    return using_settings(spark, {_OPEN_COST_CONF: str(open_cost)})


def use_sortable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Scan files in splits small enough for a task to sort in memory.

    The file open cost is scaled down proportionally, so a task reads as many small files as before.
    """
    return using_settings(spark, _get_split_settings(spark))


def read_with_sortable_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read via ``read_fn`` with the :func:`use_sortable_splits` settings, whenever the scan runs.

    A task that feeds a shuffle of over 200 partitions sorts its whole split. Split sizes come from
    the session that opened the files, so the read uses a cloned session. The union, which Spark
    optimizes away, rebinds the result to the caller's session, whose settings are unchanged.
    """
    df = read_fn(spark)
    if df._jdf.queryExecution().analyzed().stats().sizeInBytes() <= _SORTED_SPLIT_BYTES:
        return df
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in _get_split_settings(scan_session).items():
        scan_session.conf.set(name, value)
    return df.limit(0).union(read_fn(scan_session))


def _get_split_settings(spark: SparkSession) -> dict[str, str]:
    conf = spark._jsparkSession.sessionState().conf()
    with _lock:
        max_partition_bytes = conf.filesMaxPartitionBytes()
        open_cost = conf.filesOpenCostInBytes()
    split_bytes = min(max_partition_bytes, _SORTED_SPLIT_BYTES)
    return {
        "spark.sql.files.openCostInBytes": str(
            open_cost * split_bytes // max_partition_bytes
        ),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
