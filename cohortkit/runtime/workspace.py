"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is written here outlives any executor, so a job that loses one reads it again instead of
recomputing, or worse, recomputing differently.
"""

import atexit
import functools
import gc
import shutil
import tempfile
import threading
import time

from pyspark.sql import DataFrame, SparkSession

from cohortkit.runtime.files import HadoopFileSystem, join_path, unique_name
from cohortkit.runtime.session import is_single_machine

_lock = threading.RLock()

# `release_driver_memory` waits at least this multiple of its last GC pause before collecting again.
_WORK_TO_GC_PAUSE_RATIO = 15
_cleanup_lock = threading.Lock()
_next_release = 0.0


def shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory deleted on application exit.
    """
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not is_single_machine(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            temp_dir = tempfile.mkdtemp(prefix="cohortkit-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
    return root or sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Make `checkpoint()` write to the shared directory, even if it was configured after the session started."""
    with _lock:
        root = shared_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared directory path for output with the same lifetime as `shared_root`."""
    return join_path(shared_root(spark), unique_name(purpose))


@functools.cache
def _scratch_root(spark: SparkSession, root: str) -> str:
    return HadoopFileSystem(spark).make_scratch_folder(root)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a shared temporary directory that is deleted when the application exits."""
    with _lock:
        return join_path(_scratch_root(spark, shared_root(spark)), unique_name(purpose))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    This truncates the lineage and keeps the rows stable across actions. It also gives the optimizer accurate
    size statistics, so later joins broadcast the result only if it is small.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )
    return spark.read.schema(df.schema).parquet(folder)


def materialize_in_buckets(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so that joins and aggregations on that key avoid a shuffle."""
    spark = df.sparkSession
    table_name = unique_name("buckets").replace("-", "_")
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, "table"))
    try:
        return spark.table(table_name)
    finally:
        # The catalog entry is only needed to load the bucket metadata. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files to free disk space before the next large stage.

    Spark's ContextCleaner only detects unused shuffles after a garbage collection, by default every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def release_driver_memory(spark: SparkSession) -> None:
    """Reclaim driver memory after a long series of jobs. Rate-limited, so it is safe to call frequently.

    Each job uses several MB to broadcast its tasks, regardless of row count. The heap grows to hold these
    broadcasts, and only a full garbage collection reliably shrinks it again.
    """
    global _next_release
    with _cleanup_lock:
        start_time = time.monotonic()
        if start_time >= _next_release:
            release_shuffle_files(spark)
            _next_release = start_time + (1 + _WORK_TO_GC_PAUSE_RATIO) * (
                time.monotonic() - start_time
            )
