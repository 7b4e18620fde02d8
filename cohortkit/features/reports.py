"""Profiling reports on the source data and the records discarded during feature engineering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.features.apps import (
    join_label_categories,
    aggregate_device_apps,
    deduplicate_app_labels,
    count_entries_per_event,
    deduplicate_events,
    get_non_null_app_events,
    join_app_events_with_devices,
)
from cohortkit.features.devices import PHONE_COLUMNS
from cohortkit.operators.aggregates import distinct_values
from cohortkit.operators.columns import union_all
from cohortkit.operators.joins import fanout_join, lookup_join, prepare_small_join_side
from cohortkit.operators.ordering import head
from cohortkit.operators.sketches import distinct_sketch
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import Dataset


def device_coverage(data: Dataset) -> DataFrame:
    """Count devices for each combination of split membership and available feature families."""
    flags = ["in_train", "in_test", "has_phone", "has_events", "has_apps"]
    events_with_apps = distinct_values(
        get_non_null_app_events(data), "event_id"
    ).withColumn("has_apps", F.lit(True))
    events = deduplicate_events(data.device_events).join(
        events_with_apps, "event_id", "left"
    )
    flagged_rows = union_all(
        [
            data.train_devices.select("device_id", F.lit(True).alias("in_train")),
            data.test_devices.select("device_id", F.lit(True).alias("in_test")),
            data.device_brands.select("device_id", F.lit(True).alias("has_phone")),
            events.select("device_id", F.lit(True).alias("has_events"), "has_apps"),
        ]
    )
    device_flags = flagged_rows.groupBy("device_id").agg(
        *((F.count(flag) > 0).alias(flag) for flag in flags)
    )
    return device_flags.groupBy(*flags).agg(F.count("*").alias("n_devices"))


def brand_conflicts(data: Dataset) -> DataFrame:
    """Report devices with conflicting phone records, showing the retained phone and the first that differs."""
    phones = materialize(
        data.device_brands.groupBy(
            "device_id", F.struct(*PHONE_COLUMNS).alias("phone")
        ).agg(F.min("row_ord").alias("first_ord"), F.count("*").alias("phone_rows"))
    )
    conflicts = (
        phones.groupBy("device_id")
        .agg(
            F.sum("phone_rows").alias("n_rows"),
            F.count("*").alias("n_phones"),
            F.min("first_ord").alias("kept_ord"),
            F.min_by("phone", "first_ord").alias("kept"),
        )
        .filter(F.col("n_phones") > 1)
    )
    return (
        lookup_join(phones, conflicts, "device_id", "inner")
        .filter(F.col("first_ord") > F.col("kept_ord"))
        .groupBy("device_id", "n_rows", "n_phones", "kept")
        .agg(F.min_by("phone", "first_ord").alias("other"))
        .select(
            "device_id",
            "n_rows",
            "n_phones",
            F.col("kept.phone_brand").alias("kept_brand"),
            F.col("kept.device_model").alias("kept_model"),
            F.col("other.phone_brand").alias("other_brand"),
            F.col("other.device_model").alias("other_model"),
        )
    )


def heaviest_events(data: Dataset, n: int = 100) -> DataFrame:
    """Return the top `n` events by label join fan-out, with their devices. Break ties by lowest `event_id`."""
    top_events = materialize(
        head(count_entries_per_event(data), [F.desc("appcounts"), F.asc("event_id")], n)
    )
    matched_events = data.device_events.join(
        F.broadcast(top_events), "event_id", "left_semi"
    )
    return top_events.join(
        deduplicate_events(matched_events), "event_id", "left"
    ).select(
        (F.col("pos") + 1).cast("int").alias("place"),
        "event_id",
        "device_id",
        "n_apps",
        "appcounts",
    )


def category_reach_by_group(data: Dataset) -> DataFrame:
    """Compute the share of each demographic group's active training devices that have an app in each category.

    `lift` is that share (`reach`) divided by the same share across all active training devices.
    """
    active_ids = distinct_values(data.device_events, "device_id")
    active_devices = materialize(
        data.train_devices.join(active_ids, "device_id").select(
            "device_id", "demo_group"
        )
    )
    group_sizes = prepare_small_join_side(
        active_devices.groupBy("demo_group").agg(F.count("*").alias("group_size"))
    )
    app_categories = prepare_small_join_side(
        join_label_categories(data).select("app_id", "category").dropna().distinct()
    )
    device_counts = (
        fanout_join(
            aggregate_device_apps(data, active_devices).drop("n"),
            app_categories,
            "app_id",
            "inner",
        )
        .groupBy("category", "demo_group")
        .agg(F.count_distinct("device_id").alias("n_devices"))
    )
    # Each category has one row per group, so the window partitions are small.
    overall_reach = (
        F.sum("n_devices").over(Window.partitionBy("category")) / active_devices.count()
    )
    reach = F.col("n_devices") / F.col("group_size")
    return lookup_join(
        device_counts, group_sizes, "demo_group", skew_from=active_devices
    ).select(
        "category",
        "demo_group",
        "n_devices",
        reach.alias("reach"),
        (reach / overall_reach).alias("lift"),
    )


def approx_label_reach(data: Dataset) -> DataFrame:
    """Estimate the number of distinct devices per label.

    HyperLogLog sketches are built per app and merged per label, so the label join processes one row
    per app instead of every `app_events` row.
    """
    app_sketches = (
        join_app_events_with_devices(data)
        .groupBy("app_id")
        .agg(distinct_sketch("device_id").alias("devices"))
    )
    return (
        lookup_join(deduplicate_app_labels(data), app_sketches, "app_id", "inner")
        .groupBy("label_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"))
    )
