"""Cluster utilities for partitioning, shared storage, checkpointing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Broadcast row limit: about 100 MB in memory for a dozen numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

# Dimension tables also contain strings, so their broadcast limit is lower.
MAX_DIMENSION_ROWS = 100_000

# Minimum skew threshold: a single task can always handle a group of this size.
_MIN_SKEW_ROWS = 50_000

# A task that sorts or groups this many narrow rows needs about 200 MB.
_MAX_TASK_ROWS = 500_000

# Ordered operations use a few dozen range buckets per partition. This cap keeps the bucket table
# small enough to broadcast regardless of the row count.
_MAX_SHUFFLE_PARTITIONS = 16_384

# A task that only streams its rows reads up to this many input partitions sequentially.
_MAX_PARTITIONS_PER_TASK = 8

T = TypeVar("T")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and default parallelism, up to the cap."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(partitions, spark.sparkContext.defaultParallelism), _MAX_SHUFFLE_PARTITIONS
    )


def get_skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the group size that would skew a shuffle, based on the average partition size."""
    return max(n_rows // get_num_partitions(spark, n_rows), _MIN_SKEW_ROWS)


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the session's parallelism, scaled up with ``n_rows`` to keep partitions small."""
    return min(
        max(get_parallelism(spark), math.ceil(n_rows / _MAX_TASK_ROWS)),
        _MAX_SHUFFLE_PARTITIONS,
    )


def repartition_by_key(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition up to ``n_rows`` rows by key, scaling the partition count with the input."""
    if n_rows <= _MAX_TASK_ROWS:
        return rows.repartition(key)
    return rows.repartition(get_num_partitions(rows.sparkSession, n_rows), key)


def coalesce_partitions(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce ``n_partitions`` partitions to a multiple of the core count, without a shuffle.

    Longer tasks amortize Python task startup, which costs about as much as sending 100,000 rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        cores * math.ceil(n_partitions / (cores * _MAX_PARTITIONS_PER_TASK))
    )


@contextmanager
def sized_shuffles(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Size all of the session's shuffles like :func:`repartition_by_key` until the block exits.

    Spark rewrites floating-point or nullable join keys, and then ignores a ``repartition``.
    """
    n_partitions = get_num_partitions(spark, n_rows)
    overrides = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with _override_conf(spark, overrides if n_rows > _MAX_TASK_ROWS else {}):
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files after each action instead of waiting for GC."""
    return _override_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


@contextmanager
def _override_conf(
    spark: SparkSession, wanted: Mapping[str, int | bool]
) -> Iterator[None]:
    with ExitStack() as stack:
        for name in wanted:
            if (previous := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous)
            spark.conf.set(name, wanted[name])
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="stratafold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return filesystem.make_unique_path(get_shared_dir(spark), f"stratafold-{purpose}")


def temp_shared_dir(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create a shared directory for intermediate tables and delete it when the block exits."""
    return filesystem.temporary_folder(
        spark, get_shared_dir(spark), f"stratafold-{purpose}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes unused checkpoints.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row id as a compact shuffle and sort key, then :func:`checkpoint`.

    Ids are assigned after the last shuffle and saved immediately, so retries cannot duplicate them.
    """
    return checkpoint(rows.withColumn(name, F.monotonically_increasing_id()))


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write a large intermediate to a new Parquet ``path`` and reload it for column pruning."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a table within the row limit. Larger ones are shuffled, and AQE handles skew."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def dimension(table: DataFrame) -> DataFrame:
    """Broadcast a stored dimension table if it has at most ``MAX_DIMENSION_ROWS`` rows."""
    return F.broadcast(table) if table.offset(MAX_DIMENSION_ROWS).isEmpty() else table


def lookup(summary: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for joining back to its source rows, and broadcast it if small.

    Spark cannot estimate the size of an aggregate and would shuffle the large side by the
    group key, including skewed keys. Materializing and counting the summary first avoids that.
    """
    checkpointed = checkpoint(summary)
    return broadcast_if_small(checkpointed, checkpointed.count())


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
