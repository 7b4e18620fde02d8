"""Sampling for trial runs, and approximate aggregations that are much cheaper than exact ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features import extracts, reports
from cohortkit.features.apps import deduplicate_events
from cohortkit.features.devices import event_counts, join_feature_blocks
from cohortkit.functions.text import as_category
from cohortkit.operators import sketches
from cohortkit.operators.aggregates import count_by_key
from cohortkit.operators.columns import fill_null_column, stack_tables
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.sampling import sample_rows
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.workspace import new_shared_folder
from cohortkit.sources.dataset import open_dataset, write_dataset

_SAMPLE_ID_COLUMNS = {
    "train_devices": ["device_id"],
    "test_devices": ["device_id"],
    "device_events": ["device_id", "event_id"],
    "app_events": ["event_id", "app_id"],
}


def sample_n(spark: SparkSession, folder: str, n: int = 50, seed: int = 0) -> DataFrame:
    """Independently sample exactly `n` rows from each of the four main tables and return their IDs."""
    data = open_dataset(spark, folder)

    def sample_table(name: str) -> tuple[str, DataFrame]:
        return name, sample_rows(
            data[name].select(*_SAMPLE_ID_COLUMNS[name]), n, seed=f"{seed} {name}"
        )

    return stack_tables(
        dict(map_concurrently(spark, sample_table, _SAMPLE_ID_COLUMNS)), "table_name"
    )


def linked_sample(
    spark: SparkSession,
    folder: str,
    n: int = 50,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write a sample of `n` training and `n` test devices with all related rows, and return row counts per device."""
    data = open_dataset(spark, folder)
    output = output or new_shared_folder(spark, "linked-sample")
    sampled_devices = extracts.sample_devices(data, n, seed)
    write_dataset(
        extracts.filter_dataset_by_devices(data, sampled_devices),
        output,
        extracts.LINKED_TABLES,
    )

    sample = open_dataset(spark, output)
    app_events = lookup_join(
        sample.app_events, deduplicate_events(sample.device_events), "event_id"
    )
    counts = [
        count_by_key(sample.device_brands, "device_id", "row_ord", "n_phone_rows"),
        count_by_key(sample.device_events, "device_id", "event_id", "n_event_rows"),
        count_by_key(app_events, "device_id", "event_id", "n_app_rows"),
    ]
    return join_feature_blocks(sampled_devices, *counts).fillna(0)


def approx_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct device, event and app counts in the two event tables, scanning each once."""
    data = open_dataset(spark, folder)
    keys_by_table = {
        "device_events": ["device_id", "event_id"],
        "app_events": ["event_id", "app_id"],
    }
    counts = {
        table: sketches.approx_distinct_counts(data[table], keys)
        for table, keys in keys_by_table.items()
    }
    return stack_tables(counts, "table_name")


def approx_label_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct devices per app label to guide feature selection."""
    return reports.approx_label_reach(open_dataset(spark, folder))


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of event count per training device, by demographic group."""
    data = open_dataset(spark, folder)
    activity = fill_null_column(
        join_feature_blocks(data.train_devices, event_counts(data, "event_count")),
        "event_count",
        0,
    )
    quantiles = sketches.approx_percentiles(
        activity, "demo_group", "event_count", [50, 75, 90, 99]
    )
    return quantiles.withColumnRenamed("n_rows", "n_devices")


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find device and app IDs that account for roughly 1% or more of their table's rows and may cause join skew."""
    data = open_dataset(spark, folder)
    tables_by_key = {"device_id": data.device_events, "app_id": data.app_events}
    output_columns = [as_category(F.col("value")).alias("item"), "approx_rows"]
    hot_keys = {
        key: sketches.frequent_values(df, key, 0.01).select(*output_columns)
        for key, df in tables_by_key.items()
    }
    return stack_tables(hot_keys, "column_name")
