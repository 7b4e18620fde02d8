"""Streaming versions of the batch features. Each job returns a writer; the caller sets a trigger and starts it.

Rows can arrive arbitrarily late, so no watermark could safely evict Spark's streaming state. These jobs
avoid the state store: each micro-batch is aggregated to one row per key and upserted into the target table,
which holds all state. Each job checkpoints inside its table's folder, so recovering from a failure only
takes a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.features.apps import FLAGGED_COUNTS, count_apps_per_event
from cohortkit.features.devices import PHONE_COLUMNS
from cohortkit.functions.arithmetic import is_set
from cohortkit.operators.columns import union_all
from cohortkit.runtime.files import join_path
from cohortkit.sources.keyed_table import KeyedTable, min_by_rule

_PAIR_COUNTS = ("n_apps", "n_installed", "n_active")


def progress_folder(table_folder: str) -> str:
    """Return the checkpoint location for the job that writes this table."""
    return join_path(table_folder, "_progress")


def for_each_named_batch(
    stream: DataFrame, folder: str, func: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls `func` on each micro-batch, with a batch ID that is stable across retries.

    Spark restarts batch numbering whenever the checkpoint is reset, so the batch ID includes the checkpoint's
    query ID. A job that loses its checkpoint therefore reprocesses all source rows instead of skipping any.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "Spark did not tell which streaming query this micro-batch belongs to"
            )
        func(f"batch-{query_id}-{epoch_id}", batch_df)

    return stream.writeStream.option(
        "checkpointLocation", progress_folder(folder)
    ).foreachBatch(process_batch)


def merge_stream(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Upsert each micro-batch into the table exactly once, even if it is retried after a restart."""
    return for_each_named_batch(
        stream, table.folder, lambda batch_id, df: table.merge(batch_id, transform(df))
    )


def device_event_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of event counts and first and last event timestamps per device."""
    schema = "device_id string, counts bigint, first_event_ts timestamp_ntz, last_event_ts timestamp_ntz"
    return KeyedTable(
        spark,
        folder,
        schema,
        {"counts": F.sum, "first_event_ts": F.min, "last_event_ts": F.max},
    )


def count_device_events(events: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert into a `device_event_counts_table`. Duplicate, late and null-timestamp rows are all counted."""
    updates_df = events.filter(F.col("device_id").isNotNull()).select(
        "device_id",
        F.lit(1).alias("counts"),
        F.col("event_ts").alias("first_event_ts"),
        F.col("event_ts").alias("last_event_ts"),
    )
    return merge_stream(updates_df, table)


def first_phones_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table holding each device's first phone record (lowest `row_ord` so far) and its row count."""
    schema = "device_id string, row_ord bigint, phone_brand string, device_model string, n_rows bigint"
    rules = {
        "row_ord": F.min,
        **dict.fromkeys(PHONE_COLUMNS, min_by_rule("row_ord")),
        "n_rows": F.sum,
    }
    return KeyedTable(spark, folder, schema, rules)


def keep_first_phones(phones: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert into a `first_phones_table`. A late-arriving row with a lower `row_ord` replaces the existing one."""
    return merge_stream(phones.withColumn("n_rows", F.lit(1)), table)


def event_app_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of total, installed, active and game app counts per event."""
    rules = dict.fromkeys(["appcounts", *FLAGGED_COUNTS], F.sum)
    schema = ", ".join(f"{name} bigint" for name in ["event_id", *rules])
    return KeyedTable(spark, folder, schema, rules)


def count_event_apps(
    app_events: DataFrame, app_label_counts: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert into an `event_app_counts_table`. `app_label_counts` is the static output of `count_labels_per_app`."""
    return merge_stream(
        app_events,
        table,
        lambda batch_df: count_apps_per_event(batch_df, app_label_counts),
    )


def event_pairs_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of per-event join state from both streams: device ID, event row count and app row counts."""
    schema = "event_id bigint, device_id string, copies bigint, n_apps bigint, n_installed bigint, n_active bigint"
    rules = {"device_id": F.max, "copies": F.sum, **dict.fromkeys(_PAIR_COUNTS, F.sum)}
    return KeyedTable(spark, folder, schema, rules)


def pair_events_with_apps(
    events: DataFrame, app_events: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert both streams into an `event_pairs_table`, regardless of which side arrives first.

    A stream-stream join would keep every row of both streams in state indefinitely. Joined row counts are
    the product of each side's counts, so one row per event is enough.
    """
    event_updates = events.filter(F.col("device_id").isNotNull()).select(
        "event_id", "device_id", F.lit(1).alias("copies")
    )
    app_updates = app_events.filter(F.col("app_id").isNotNull()).select(
        "event_id",
        F.lit(1).alias("n_apps"),
        is_set("is_installed").cast("int").alias("n_installed"),
        is_set("is_active").cast("int").alias("n_active"),
    )
    return merge_stream(union_all([event_updates, app_updates]), table)


def device_app_totals(event_pairs: DataFrame) -> DataFrame:
    """Count total, installed and active event-app row pairs per device from an `event_pairs_table`."""
    matched_df = event_pairs.dropna(subset=["device_id", "n_apps"])
    return matched_df.groupBy("device_id").agg(
        *(F.sum(F.col(c) * F.col("copies")).alias(c) for c in _PAIR_COUNTS)
    )
