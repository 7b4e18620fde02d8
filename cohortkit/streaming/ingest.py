"""Ingest the event stream into a deduplicated table partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.operators.joins import prefilter_by_batch_keys
from cohortkit.runtime.files import HadoopFileSystem, join_path, unique_name
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.streaming.upserts import progress_folder

_STORED_SCHEMA = StructType(
    [*SCHEMAS["device_events"], StructField("event_day", DateType())]
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingested events with their `event_day`, which is null for events without a timestamp."""
    return spark.read.schema(_STORED_SCHEMA).parquet(folder).drop("arrival")


def append_new_events(batch_df: DataFrame, folder: str) -> None:
    """Deduplicate the batch and append the events that are not already in the table.

    Duplicates of an event share its timestamp, so only the batch's day partitions need checking, however late a
    duplicate arrives. Retries are idempotent: even after a partial write, only missing events are appended.
    """
    spark = batch_df.sparkSession
    fs = HadoopFileSystem(batch_df.sparkSession)
    events = batch_df.withColumn("event_day", F.col("event_ts").cast("date"))
    days = (
        events.select(
            F.coalesce(F.col("event_day").cast("string"), F.lit(_NULL_PARTITION))
        )
        .distinct()
        .collect()
    )
    partition_paths = list(
        filter(fs.exists, (join_path(folder, f"event_day={day}") for (day,) in days))
    )

    new_events = events.dropDuplicates(["event_id"])
    if partition_paths:
        existing_df = spark.read.schema("event_id bigint").parquet(
            *partition_paths, recursiveFileLookup=True
        )
        new_events = new_events.join(
            prefilter_by_batch_keys(existing_df, batch_df, "event_id"),
            "event_id",
            "left_anti",
        )

    # Stage the write: appending in place could also commit task files left behind by a killed run.
    with fs.staging_folder(folder) as staging_root:
        staging_path = join_path(staging_root, "events")
        # Rebalancing coalesces a small day partition into one file and splits a large one across tasks.
        new_events.hint("rebalance", "event_day").write.partitionBy(
            "event_day"
        ).parquet(staging_path)
        for day in fs.names(staging_path):
            fs.move(
                join_path(staging_path, day),
                join_path(folder, day, f"arrival={unique_name('batch')}"),
            )


def ingest_events(events: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that ingests an event stream into `folder`. Late events are never dropped."""
    writer = events.writeStream.option("checkpointLocation", progress_folder(folder))
    return writer.foreachBatch(lambda batch_df, _: append_new_events(batch_df, folder))
