"""High-dimensional sparse device features in long format, with one row per nonzero cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.features.apps import (
    aggregate_device_apps,
    aggregate_device_labels,
    join_app_events_with_devices,
)
from cohortkit.features.devices import (
    event_counts,
    first_phones,
    filter_by_split,
    get_all_devices,
    join_feature_blocks,
)
from cohortkit.functions.arithmetic import is_set
from cohortkit.functions.text import as_category
from cohortkit.operators.columns import stack_tables
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import sorted_vocabulary
from cohortkit.operators.skew import (
    SALT_COLUMN,
    repartition_with_salt,
    estimate_num_partitions,
)
from cohortkit.runtime.workspace import materialize, materialize_in_buckets
from cohortkit.sources.dataset import Dataset


def build_device_app_matrix(data: Dataset) -> DataFrame:
    """Build the device-by-app matrix for both splits, using the app vocabulary of the training split.

    Each cell counts the device's distinct events that include the app, and those in which it is active.
    """
    n_tasks = estimate_num_partitions(data.app_events)
    app_counts = materialize(
        repartition_with_salt(
            join_app_events_with_devices(data, n_tasks),
            "device_id",
            "app_id",
            n_tasks,
            skew_from=data.device_events,
        )
        .groupBy("device_id", SALT_COLUMN, "app_id", "event_id")
        .agg(F.bool_or(is_set("is_active")).alias("is_active"))
        .groupBy("device_id", SALT_COLUMN, "app_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("is_active").alias("n_active_events"),
        )
        .drop(SALT_COLUMN)
    )
    counts_with_split = lookup_join(
        app_counts,
        get_all_devices(data).select("split", "device_id"),
        "device_id",
        "inner",
    )
    app_vocabulary = sorted_vocabulary(
        filter_by_split(counts_with_split, "train"), "app_id"
    ).toDF("app_id", "app_index")
    return lookup_join(
        counts_with_split, app_vocabulary, "app_id", "inner", skew_from=app_counts
    ).select("split", "device_id", "app_index", "app_id", "n_events", "n_active_events")


def build_device_indicators(
    data: Dataset, devices: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Materialize each device's nonzero indicator features as rows of `family`, `device_id` and `item`.

    Supported families are 'brand', 'model', 'app', 'label' and 'activity', which bins the event count on a
    log2 scale: 0, 1-2, 3-6, 7-14 and so on. The result is bucketed by `device_id` because every training and
    scoring run joins on that key.
    """
    device_ids = devices.select("device_id")
    base_features = join_feature_blocks(
        device_ids, first_phones(data), event_counts(data)
    )
    activity_bin = F.floor(F.log2(F.coalesce("counts", F.lit(0)) + 1))
    base_indicators = base_features.select(
        "device_id",
        F.col("phone_brand").alias("brand"),
        F.col("device_model").alias("model"),
        as_category(activity_bin).alias("activity"),
    ).unpivot("device_id", None, "family", "item")

    device_apps = aggregate_device_apps(data, device_ids)
    items_by_family = {
        "app": device_apps.select(
            "device_id", as_category(F.col("app_id")).alias("item")
        ),
        "label": aggregate_device_labels(data, device_apps).select(
            "device_id", as_category(F.col("label_id")).alias("item")
        ),
    }
    indicators = stack_tables(items_by_family, "family").unionByName(
        base_indicators.filter(F.col("item").isNotNull())
    )
    n_buckets = max(
        estimate_num_partitions(device_apps), estimate_num_partitions(device_ids)
    )
    return materialize_in_buckets(
        indicators.filter(F.col("family").isin(list(families))), "device_id", n_buckets
    )
