"""App and label queries at app row, event and device level. See `features.apps` for the definition of an entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features import apps, sparse
from cohortkit.operators import columns, windows
from cohortkit.operators.aggregates import count_by_key
from cohortkit.operators.joins import fanout_join, lookup_join, prepare_small_join_side
from cohortkit.operators.ordering import head
from cohortkit.plans.sql_parts import (
    DEVICE_ACTIVITY_CTE,
    APP_ENTRIES_CTE,
    EVENT_ENTRY_COUNTS_CTE,
    LISTED_DEVICES_CTE,
)
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import open_dataset


def app_category_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app event row once per label, with the label's category and game flag."""
    return apps.join_app_events_with_labels(open_dataset(spark, folder))


APP_CATEGORY_JOIN_SQL = f"""WITH {APP_ENTRIES_CTE}
SELECT event_id, app_id, is_installed, is_active, label_id, category, game FROM entries"""


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries for installed, active games. Both sides are filtered before the join."""
    data = open_dataset(spark, folder)
    active_apps = columns.filter_equals(
        data.app_events, {"is_installed": 1, "is_active": 1}
    )
    games = prepare_small_join_side(
        columns.filter_equals(apps.join_label_categories(data), {"game": 1}).select(
            "app_id", "label_id"
        )
    )
    entries = fanout_join(
        active_apps.select("event_id", "app_id"), games, "app_id", "inner"
    )
    return entries.select("event_id", "app_id", "label_id")


FILTER_EQUALS_SQL = f"""WITH {APP_ENTRIES_CTE}
SELECT event_id, app_id, label_id FROM entries WHERE is_installed = 1 AND is_active = 1 AND game = 1"""


def head_then_count(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Preview the app count per label using the first `n` entries, ordered by event, app and label.

    Every app row produces at least one entry, so only the first `n` app rows need to be joined.
    """
    data = open_dataset(spark, folder)
    sort_keys = [
        F.col(name).asc_nulls_last() for name in ("event_id", "app_id", "label_id")
    ]
    first_apps = materialize(
        head(data.app_events.select("event_id", "app_id"), sort_keys[:2], n).drop("pos")
    )
    matched_labels = data.app_labels.join(
        F.broadcast(first_apps), "app_id", "left_semi"
    )
    first_entries = head(
        fanout_join(first_apps, matched_labels, "app_id"), sort_keys, n
    )
    return count_by_key(first_entries, "label_id", "app_id", "n_apps")


HEAD_THEN_COUNT_SQL = f"""WITH {APP_ENTRIES_CTE}
SELECT label_id, count(*) AS n_apps FROM (SELECT * FROM entries ORDER BY event_id, app_id, label_id LIMIT 5)
WHERE label_id IS NOT NULL GROUP BY label_id"""


def event_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's total, installed, active and game entry counts, along with its app count."""
    data = open_dataset(spark, folder)
    return apps.count_apps_per_event(data.app_events, apps.count_labels_per_app(data))


EVENT_APP_COUNTS_SQL = f"""WITH {EVENT_ENTRY_COUNTS_CTE}
SELECT * FROM event_entries
JOIN (SELECT event_id, count(app_id) AS n_apps FROM app_events GROUP BY event_id) USING (event_id)"""


def event_label_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each event with at least one app, count the rows that one-hot encoding its labels would produce."""
    counts = apps.count_entries_per_event(open_dataset(spark, folder))
    return counts.select("event_id", F.col("appcounts").alias("appcounts_label"))


EVENT_LABEL_COUNT_SQL = f"""WITH {EVENT_ENTRY_COUNTS_CTE}
SELECT event_id, appcounts AS appcounts_label FROM event_entries WHERE appcounts > 0"""


def label_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each label per event (bag of labels)."""
    return apps.count_event_labels(open_dataset(spark, folder))


LABEL_BAG_SQL = """
SELECT event_id, label_id, count(*) AS n FROM app_events JOIN app_labels USING (app_id)
WHERE label_id IS NOT NULL GROUP BY ALL"""


def window_count_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry with its event's installed, active and game counts, null where the entry lacks that flag."""
    entries = apps.entries_with_event_counts(open_dataset(spark, folder))
    return entries.select("event_id", "app_id", "label_id", *apps.FLAGGED_COUNTS)


WINDOW_COUNT_MASKED_SQL = f"""WITH {APP_ENTRIES_CTE}
SELECT event_id, app_id, label_id,
       CASE WHEN is_installed = 1 THEN count(app_id) FILTER (is_installed = 1) OVER event END AS appcounts_isinst,
       CASE WHEN is_active = 1 THEN count(app_id) FILTER (is_active = 1) OVER event END AS appcounts_isactv,
       CASE WHEN game = 1 THEN count(app_id) FILTER (game = 1) OVER event END AS appcounts_isgame
FROM entries WINDOW event AS (PARTITION BY event_id)"""


def window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event row with its entry count and the total for its device."""
    data = open_dataset(spark, folder)
    entry_counts = apps.count_entries_per_event(data).select("event_id", "appcounts")
    events = lookup_join(
        data.device_events.select("event_id", "device_id"), entry_counts, "event_id"
    )
    events = materialize(columns.fill_null_column(events, "appcounts", 0))
    return windows.window_sum(events, "device_id", "appcounts", "appcounts1")


WINDOW_SUM_SQL = f"""WITH {DEVICE_ACTIVITY_CTE}
SELECT event_id, device_id, coalesce(appcounts, 0) AS appcounts, appcounts1
FROM device_events LEFT JOIN event_entries USING (event_id) LEFT JOIN activity USING (device_id)"""


def device_app_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total entry count for each device with events."""
    return apps.compute_device_activity(open_dataset(spark, folder)).drop("counts")


DEVICE_APP_TOTAL_SQL = (
    f"WITH {DEVICE_ACTIVITY_CTE} SELECT device_id, appcounts1 FROM activity"
)


def device_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the event rows and the total, installed, active and game entries for each device with events."""
    data = open_dataset(spark, folder)
    sum_cols = {
        "appcounts1": "appcounts",
        "total_installed": "appcounts_isinst",
        "total_active": "appcounts_isactv",
        "total_game": "appcounts_isgame",
    }
    entry_counts = apps.count_apps_per_event(
        data.app_events, apps.count_labels_per_app(data)
    )
    return apps.aggregate_by_device(data.device_events, entry_counts, sum_cols).drop(
        "last_event_ts"
    )


DEVICE_USAGE_TOTALS_SQL = f"""WITH {EVENT_ENTRY_COUNTS_CTE}
SELECT device_id, count(*) AS counts, coalesce(sum(appcounts), 0)::BIGINT AS appcounts1,
       coalesce(sum(appcounts_isinst), 0)::BIGINT AS total_installed,
       coalesce(sum(appcounts_isactv), 0)::BIGINT AS total_active,
       coalesce(sum(appcounts_isgame), 0)::BIGINT AS total_game
FROM device_events LEFT JOIN event_entries USING (event_id) WHERE device_id IS NOT NULL GROUP BY device_id"""


def device_label_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's label counts (bag of labels) across all its events."""
    return apps.device_label_bag(open_dataset(spark, folder))


DEVICE_LABEL_BAG_SQL = """
SELECT device_id, label_id, count(*) AS n, count(DISTINCT event_id) AS n_events, count(DISTINCT app_id) AS n_apps
FROM device_events JOIN app_events USING (event_id) JOIN app_labels USING (app_id)
WHERE device_id IS NOT NULL AND label_id IS NOT NULL GROUP BY ALL"""


def device_app_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse device-by-app matrix for both splits, fitting the app vocabulary on the training devices."""
    return sparse.build_device_app_matrix(open_dataset(spark, folder))


DEVICE_APP_MATRIX_SQL = f"""WITH {LISTED_DEVICES_CTE},
cells AS (
    SELECT split, device_id, app_id, count(DISTINCT event_id) AS n_events,
           count(DISTINCT event_id) FILTER (is_active = 1) AS n_active_events
    FROM listed JOIN device_events USING (device_id) JOIN app_events USING (event_id)
    WHERE app_id IS NOT NULL GROUP BY ALL),
apps AS (
    SELECT app_id, row_number() OVER (ORDER BY app_id) - 1 AS app_index
    FROM (SELECT DISTINCT app_id FROM cells WHERE split = 'train'))
SELECT split, device_id, app_index, app_id, n_events, n_active_events FROM cells JOIN apps USING (app_id)"""
