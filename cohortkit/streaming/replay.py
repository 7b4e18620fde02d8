"""Replay static tables through a streaming job to backfill data or test restart recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.files import HadoopFileSystem, join_path
from cohortkit.runtime.workspace import scratch_folder


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return reader.parquet(folder)


def split_into_batches(df: DataFrame, n_batches: int) -> list[str]:
    """Distribute rows across `n_batches` Parquet folders, regardless of key or timestamp, and return the paths.

    Rows sharing a key, including duplicates, can land in different batches, simulating an out-of-order feed.
    """
    folder = scratch_folder(df.sparkSession, "batches")
    batch_col = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_batches))
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(folder)
    batch_paths = [join_path(folder, f"batch={i}") for i in range(n_batches)]
    fs = HadoopFileSystem(df.sparkSession)
    for batch_path in batch_paths:
        fs.make_folder(batch_path)  # Spark writes no folder for an empty batch.
    return batch_paths


def replay(
    job: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    n_batches: int = 3,
) -> None:
    """Replay entire tables through a streaming job, one batch per table at a time.

    `job` takes one stream per table. For each round of batches it is rebuilt, processes the available data
    and stops, so every run must resume from the checkpoint alone.
    """
    spark = tables[0].sparkSession
    fs = HadoopFileSystem(spark)
    batches_by_table = map_concurrently(
        spark, lambda df: split_into_batches(df, n_batches), tables
    )
    source_paths = [scratch_folder(spark, "inbox") for _ in tables]
    for batch_index, batch_paths in enumerate(zip(*batches_by_table)):
        for batch_path, source_path in zip(batch_paths, source_paths):
            fs.move(batch_path, join_path(source_path, f"delivery-{batch_index}"))
        streams = (
            read_parquet_stream(spark, source_path, df.schema)
            for source_path, df in zip(source_paths, tables)
        )
        job(*streams).trigger(availableNow=True).start().awaitTermination()
