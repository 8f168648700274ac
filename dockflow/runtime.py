"""Helpers for checkpointing, caching and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dockflow.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_BROADCAST_ROWS = 20_000


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path under the shared folder and delete that path on exit."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.locate(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so the result is cheap to reuse and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, at a new ``path`` or by default in the shared folder.

    Columnar storage compresses better than a row-based checkpoint, but row order is not preserved.
    """
    spark = rows.sparkSession
    path = resolve_output_folder(spark, path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disk, compressed and in order, and unpersist on exit."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within ``max_rows``. Otherwise joins shuffle it."""
    rows = materialize(rows)
    return rows.hint("broadcast") if rows.count() <= max_rows else rows


def spread(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partition ``rows`` into a fixed number of partitions.

    Adaptive query execution sizes partitions by bytes, and would coalesce rows that are small but
    expensive to process, such as routing problems or documents written one per file, into a single task.
    """
    spark = rows.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, at_least)
    if not _is_local_mode(spark):
        # Some of the cluster's executors may not have registered yet.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return rows.repartition(num_partitions, *keys)


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan that is too small to keep every core busy. Large scans are not shuffled."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, key)
        if scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def run_together[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
