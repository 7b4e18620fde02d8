"""Joins and aggregations across events, apps and labels.

`app_events` is by far the largest table, and joining labels to it fans it out further. An *entry*
is one row of that join: an app counts once per label row, or once if it has no label. Entry counts
never need the full join, because the labels can be pre-aggregated to one row per app.

The per-app tables are broadcast when their measured size allows it, and use a salted join
otherwise. Duplicate rows are included in counts unless a function states otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.arithmetic import is_set, total
from cohortkit.operators.joins import fanout_join, lookup_join, prepare_small_join_side
from cohortkit.operators.ordering import add_row_index
from cohortkit.operators.skew import (
    SALT_COLUMN,
    register_join_keys,
    repartition_with_salt,
    estimate_num_partitions,
)
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import Dataset

# Maps each count column to the flag that must be set for an entry to be counted.
FLAGGED_COUNTS = {
    "appcounts_isinst": "is_installed",
    "appcounts_isactv": "is_active",
    "appcounts_isgame": "game",
}


def join_label_categories(data: Dataset) -> DataFrame:
    """Add the label's category and game flag to each `app_labels` row."""
    return lookup_join(data.app_labels, data.label_categories, "label_id")


def join_app_events_with_labels(data: Dataset) -> DataFrame:
    """Join each `app_events` row to every label row of its app, including the category and game flag."""
    entries = fanout_join(
        data.app_events, prepare_small_join_side(join_label_categories(data)), "app_id"
    )
    return entries.select(*data.app_events.columns, *data.label_categories.columns)


def count_labels_per_app(data: Dataset) -> DataFrame:
    """Count label rows (`n_labels`) and game label rows (`n_games`) for each labelled app."""
    labels = lookup_join(
        data.app_labels, data.label_categories.select("label_id", "game"), "label_id"
    )
    label_counts = labels.groupBy("app_id").agg(
        F.count("*").alias("n_labels"), F.count_if(is_set("game")).alias("n_games")
    )
    return prepare_small_join_side(label_counts)


def count_apps_per_event(app_events: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Count app rows and total, installed, active and game entries for each event.

    `label_counts` is the result of `count_labels_per_app`. Rows with a null `app_id` are not counted.
    """
    entry_count = F.when(F.col("app_id").isNotNull(), F.coalesce("n_labels", F.lit(1)))
    return (
        lookup_join(app_events, label_counts, "app_id")
        .groupBy("event_id")
        .agg(
            total(entry_count).alias("appcounts"),
            total(entry_count, is_set("is_installed")).alias("appcounts_isinst"),
            total(entry_count, is_set("is_active")).alias("appcounts_isactv"),
            total("n_games").alias("appcounts_isgame"),
            F.count("app_id").alias("n_apps"),
        )
    )


def entries_with_event_counts(data: Dataset) -> DataFrame:
    """Return each entry with its event's `FLAGGED_COUNTS`, each null unless the entry has that flag set.

    Equivalent to applying `windows.window_count_masked` to the entries, but computes and joins the totals
    before the label join fans out the rows.
    """
    register_join_keys(data.app_events, "app_id", "event_id")
    event_totals = count_apps_per_event(
        data.app_events, count_labels_per_app(data)
    ).select("event_id", *FLAGGED_COUNTS)
    app_events_with_totals = lookup_join(data.app_events, event_totals, "event_id")
    labels = prepare_small_join_side(join_label_categories(data).drop("category"))
    entries = fanout_join(
        app_events_with_totals, labels, "app_id", skew_from=data.app_events
    )
    return entries.withColumns(
        {
            name: F.when(is_set(flag), F.col(name))
            for name, flag in FLAGGED_COUNTS.items()
        }
    )


def get_non_null_app_events(data: Dataset) -> DataFrame:
    """Select `event_id` and `app_id` from the `app_events` rows with a non-null `app_id`."""
    return data.app_events.select("event_id", "app_id").filter(
        F.col("app_id").isNotNull()
    )


def count_entries_per_event(data: Dataset) -> DataFrame:
    """Count entries (`appcounts`) and app rows (`n_apps`) per event with apps. Does not read categories."""
    label_counts = prepare_small_join_side(
        data.app_labels.groupBy("app_id").agg(F.count("*").alias("n_labels"))
    )
    return (
        lookup_join(get_non_null_app_events(data), label_counts, "app_id")
        .groupBy("event_id")
        .agg(
            F.sum(F.coalesce("n_labels", F.lit(1))).alias("appcounts"),
            F.count("*").alias("n_apps"),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event with a non-null `device_id`, including `event_ts` and its row count (`copies`).

    Deduplication makes `event_id` unique, so this side cannot skew joins on that key.
    """
    return (
        events.filter(F.col("device_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.any_value("device_id").alias("device_id"),
            F.any_value("event_ts").alias("event_ts"),
            F.count("*").alias("copies"),
        )
    )


def aggregate_by_device(
    events: DataFrame, event_metrics: DataFrame, sum_columns: dict[str, str]
) -> DataFrame:
    """Aggregate per-event metrics for each device that has events.

    Returns `counts` (the device's event row count), `last_event_ts`, and one sum per item in `sum_columns`,
    which maps output names to `event_metrics` columns. Sums are taken over event rows and default to 0.
    """
    sum_exprs = (
        total(F.col(source) * F.col("copies")).alias(name)
        for name, source in sum_columns.items()
    )
    return (
        deduplicate_events(events)
        .join(event_metrics, "event_id", "left")
        .groupBy("device_id")
        .agg(
            F.sum("copies").alias("counts"),
            *sum_exprs,
            F.max("event_ts").alias("last_event_ts")
        )
    )


def compute_device_activity(data: Dataset) -> DataFrame:
    """Count event rows (`counts`) and their entries (`appcounts1`) for each device that has events."""
    totals = aggregate_by_device(
        data.device_events, count_entries_per_event(data), {"appcounts1": "appcounts"}
    )
    return totals.select("device_id", "counts", "appcounts1")


def deduplicate_app_labels(data: Dataset) -> DataFrame:
    """Return distinct (app, label) pairs with their row counts (`label_rows`), excluding null labels."""
    non_null_labels = data.app_labels.filter(F.col("label_id").isNotNull())
    return prepare_small_join_side(
        non_null_labels.groupBy("app_id", "label_id").agg(
            F.count("*").alias("label_rows")
        )
    )


def count_event_labels(data: Dataset, labels: DataFrame | None = None) -> DataFrame:
    """Count app label rows (`n`) per event and label, giving summed one-hot labels in sparse form.

    Pass `labels` to reuse an existing result of `deduplicate_app_labels`.
    """
    labels = deduplicate_app_labels(data) if labels is None else labels
    register_join_keys(data.app_events, "app_id", "event_id")
    n_tasks = estimate_num_partitions(data.app_events)
    joined = fanout_join(
        get_non_null_app_events(data),
        labels,
        "app_id",
        "inner",
        skew_from=data.app_events,
        n_tasks=n_tasks,
    )
    joined = repartition_with_salt(
        joined, "event_id", "label_id", n_tasks, skew_from=data.app_events
    )
    return (
        joined.groupBy("event_id", SALT_COLUMN, "label_id")
        .agg(F.sum("label_rows").alias("n"))
        .drop(SALT_COLUMN)
    )


def join_app_events_with_devices(data: Dataset, n_tasks: int = 0) -> DataFrame:
    """Add the event's `device_id` and `copies` to `app_events`, dropping rows without an app or a device."""
    event_devices = deduplicate_events(data.device_events).select(
        "event_id", "device_id", "copies"
    )
    app_events = data.app_events.filter(F.col("app_id").isNotNull())
    return lookup_join(app_events, event_devices, "event_id", "inner", n_tasks=n_tasks)


def aggregate_device_apps(data: Dataset, devices: DataFrame | None = None) -> DataFrame:
    """Return distinct (device, app) pairs with their count `n` of joined event and app rows.

    If `devices` is given, filter to those devices and include their columns. The result is materialized
    because it is far smaller than `app_events`: devices report the same apps repeatedly.
    """
    event_devices = deduplicate_events(data.device_events).select(
        "event_id", "device_id", "copies"
    )
    device_columns = ["device_id"]
    if devices is not None:
        event_devices = lookup_join(
            event_devices, devices, "device_id", "inner", skew_from=data.device_events
        )
        device_columns = devices.columns
    n_tasks = estimate_num_partitions(data.app_events)
    joined = lookup_join(
        get_non_null_app_events(data),
        event_devices,
        "event_id",
        "inner",
        skew_from=data.app_events,
        n_tasks=n_tasks,
    )
    joined = repartition_with_salt(
        joined, "device_id", "app_id", n_tasks, skew_from=data.device_events
    )
    return materialize(
        joined.groupBy(*device_columns, SALT_COLUMN, "app_id")
        .agg(F.sum("copies").alias("n"))
        .drop(SALT_COLUMN)
    )


def aggregate_device_labels(
    data: Dataset, device_apps: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Roll up `aggregate_device_apps` by device and label, counting joined rows (`n`) and distinct apps (`n_apps`)."""
    device_columns = [
        name for name in device_apps.columns if name not in ("app_id", "n")
    ]
    register_join_keys(device_apps, "app_id", "device_id")
    joined = fanout_join(
        device_apps,
        deduplicate_app_labels(data) if labels is None else labels,
        "app_id",
        "inner",
    )
    return (
        repartition_with_salt(
            joined,
            "device_id",
            "label_id",
            estimate_num_partitions(device_apps),
            skew_from=device_apps,
        )
        .groupBy(*device_columns, SALT_COLUMN, "label_id")
        .agg(
            F.sum(F.col("n") * F.col("label_rows")).alias("n"),
            F.count("*").alias("n_apps"),
        )
        .drop(SALT_COLUMN)
    )


def device_label_bag(data: Dataset) -> DataFrame:
    """Count joined rows (`n`), distinct events (`n_events`) and distinct apps (`n_apps`) per device and label.

    Devices report the same apps repeatedly, so rows are pre-aggregated per app before the label join fans them
    out. To preserve distinct counts, events are indexed in device order and tracked in a bitmap of 64-bit words.
    """
    register_join_keys(data.app_events, "app_id", "event_id")
    n_tasks = estimate_num_partitions(data.app_events)
    indexed_events = add_row_index(
        deduplicate_events(data.device_events).drop("event_ts"),
        ["device_id", "event_id"],
        "place",
    )
    device_app_events = lookup_join(
        get_non_null_app_events(data),
        indexed_events,
        "event_id",
        "inner",
        skew_from=data.app_events,
        n_tasks=n_tasks,
    )
    first_word_index = F.min("word").over(
        Window.partitionBy("device_id", SALT_COLUMN, "app_id")
    )
    app_bitmaps = (
        repartition_with_salt(
            device_app_events,
            "device_id",
            "app_id",
            n_tasks,
            skew_from=data.device_events,
        )
        .groupBy(
            "device_id", SALT_COLUMN, "app_id", F.shiftright("place", 6).alias("word")
        )
        .agg(
            F.sum("copies").alias("n"),
            F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("events"),
        )
        .withColumn("is_first", F.col("word") == first_word_index)
        .drop(SALT_COLUMN)
    )
    joined = fanout_join(
        app_bitmaps,
        deduplicate_app_labels(data),
        "app_id",
        "inner",
        skew_from=data.app_events,
        n_tasks=n_tasks,
    )
    return (
        repartition_with_salt(
            joined, "device_id", "label_id", n_tasks, skew_from=data.device_events
        )
        .groupBy("device_id", SALT_COLUMN, "label_id", "word")
        .agg(
            F.sum(F.col("n") * F.col("label_rows")).alias("n"),
            F.bit_count(F.bit_or("events")).alias("n_events"),
            F.count_if("is_first").alias("n_apps"),
        )
        .groupBy("device_id", SALT_COLUMN, "label_id")
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_events", "n_apps")))
        .drop(SALT_COLUMN)
    )
