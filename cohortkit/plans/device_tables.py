"""Device-level feature tables built from phone and activity data."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.features import devices, extracts
from cohortkit.features.devices import (
    PHONE_COLUMNS,
    event_counts,
    first_phones,
    join_feature_blocks,
)
from cohortkit.features.time_and_place import add_time_and_location_features
from cohortkit.operators import aggregates, columns, joins
from cohortkit.plans.sql_parts import (
    DEVICE_ACTIVITY_CTE,
    ENCODED_PHONES_CTE,
    EVENT_COUNTS_CTE,
    LISTED_DEVICES_CTE,
    PHONES_CTE,
)
from cohortkit.sources.dataset import open_dataset


def device_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for training and test devices: encoded brand, model and label, plus event count."""
    features = devices.build_device_features(open_dataset(spark, folder))
    return features.select("split", "device_id", *PHONE_COLUMNS, "counts", "label")


DEVICE_FEATURES_SQL = f"""WITH {LISTED_DEVICES_CTE}, {ENCODED_PHONES_CTE}, {EVENT_COUNTS_CTE}
SELECT split, device_id, phone_brand, device_model, counts,
       CASE WHEN split = 'train' THEN dense_rank() OVER (ORDER BY listed.label) - 1 END AS label
FROM listed LEFT JOIN coded_phones USING (device_id) LEFT JOIN event_counts USING (device_id)"""


def device_features_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Build the extended feature table: encoded brand and model, event count, app count and string label."""
    data = open_dataset(spark, folder)
    features = devices.add_device_app_features(data, devices.get_all_devices(data))
    return features.select(
        "split", "device_id", *PHONE_COLUMNS, "counts", "appcounts1", "label"
    )


DEVICE_FEATURES_APPS_SQL = f"""WITH {LISTED_DEVICES_CTE}, {ENCODED_PHONES_CTE}, {DEVICE_ACTIVITY_CTE}
SELECT split, device_id, phone_brand, device_model, counts, appcounts1, label
FROM listed LEFT JOIN coded_phones USING (device_id) LEFT JOIN activity USING (device_id)"""


def device_features_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Add raw phone columns and then event counts to training and test devices, validating each step."""
    features = devices.build_device_features_incrementally(open_dataset(spark, folder))
    return features.select("split", "device_id", *PHONE_COLUMNS, "event_count", "label")


DEVICE_FEATURES_INCREMENTAL_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE}, {EVENT_COUNTS_CTE}
SELECT split, device_id, phone_brand, device_model, coalesce(counts, 0) AS event_count, label
FROM listed LEFT JOIN phones USING (device_id) LEFT JOIN event_counts USING (device_id)"""

_FLAT_COLUMNS = (
    "split gender age demo_group event_ts longitude latitude phone_brand device_model "
    "is_installed is_active category game"
).split()


def device_time_place_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly event counts, active days and location features for each training and test device."""
    data = open_dataset(spark, folder)
    return add_time_and_location_features(
        devices.get_all_devices(data).select("split", "device_id"), data.device_events
    )


DEVICE_TIME_PLACE_FEATURES_SQL = f"""WITH {LISTED_DEVICES_CTE},
times AS (
    SELECT split, device_id, list(hour(event_ts)) AS hours, count(DISTINCT event_ts::DATE) AS n_days
    FROM listed LEFT JOIN device_events USING (device_id) GROUP BY ALL),
places AS (
    SELECT device_id, longitude, latitude, count(*) OVER (PARTITION BY device_id) AS n_places FROM device_events
    WHERE isfinite(longitude) AND isfinite(latitude) AND (longitude <> 0 OR latitude <> 0)
    GROUP BY device_id, longitude, latitude
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, longitude, latitude) = 1)
SELECT split, device_id, [len([own FOR own IN hours IF own = wanted]) FOR wanted IN range(24)] AS hour_counts, n_days,
       coalesce(n_places, 0) AS n_places, longitude AS usual_longitude, latitude AS usual_latitude
FROM times LEFT JOIN places USING (device_id)"""


def denormalize(spark: SparkSession, folder: str) -> DataFrame:
    """Join devices, events, phones, apps, labels and categories into one wide table and drop the join keys."""
    return extracts.denormalize(open_dataset(spark, folder)).select(*_FLAT_COLUMNS)


DENORMALIZE_SQL = f"""
SELECT {", ".join(_FLAT_COLUMNS)}
FROM (SELECT 'train' AS split, * FROM train_devices UNION ALL BY NAME SELECT 'test' AS split, * FROM test_devices)
LEFT JOIN device_events USING (device_id) LEFT JOIN device_brands USING (device_id)
LEFT JOIN app_events USING (event_id) LEFT JOIN app_labels USING (app_id)
LEFT JOIN label_categories USING (label_id)"""


def left_join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Add the device's demographic group to each event row, or null for devices outside the training set."""
    data = open_dataset(spark, folder)
    events = data.device_events.select("device_id", "event_id")
    groups = data.train_devices["device_id", "demo_group"]
    return joins.lookup_join(events, groups, "device_id")


LEFT_JOIN_LOOKUP_SQL = """
SELECT device_id, event_id, demo_group FROM device_events LEFT JOIN train_devices USING (device_id)"""


def left_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Left join training devices to events (one-to-many). A device with no events gets one row with a null event ID."""
    data = open_dataset(spark, folder)
    groups = data.train_devices["device_id", "demo_group"]
    events = data.device_events["device_id", "event_id"]
    return joins.fanout_join(groups, events, "device_id")


LEFT_JOIN_FANOUT_SQL = """
SELECT device_id, demo_group, event_id FROM train_devices LEFT JOIN device_events USING (device_id)"""


def join_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each training and test device to its first phone row, without dropping or duplicating devices."""
    data = open_dataset(spark, folder)
    all_devices = devices.get_all_devices(data).select("device_id", "split")
    return joins.join_first_match(
        all_devices, data.device_brands, "device_id", "row_ord"
    )


JOIN_FIRST_MATCH_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE}
SELECT device_id, split, phone_brand, device_model FROM listed LEFT JOIN phones USING (device_id)"""


def append_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add event and phone row counts to each training device. Suffixes disambiguate the two `counts` columns."""
    data = open_dataset(spark, folder)
    with_event_counts = join_feature_blocks(
        data.train_devices.select("device_id"), event_counts(data)
    )
    phone_counts = aggregates.count_by_key(
        data.device_brands, "device_id", "row_ord", "counts"
    )
    return joins.append_features(
        with_event_counts, phone_counts, "device_id", suffixes=("_events", "_phones")
    )


APPEND_FEATURES_SQL = f"""WITH {EVENT_COUNTS_CTE}
SELECT device_id, counts AS counts_events, counts_phones
FROM train_devices LEFT JOIN event_counts USING (device_id)
LEFT JOIN (SELECT device_id, count(*) AS counts_phones FROM device_brands GROUP BY device_id) USING (device_id)"""


def fill_null_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training device's phone columns and event count, filling all nulls with -1."""
    data = open_dataset(spark, folder)
    device_ids = data.train_devices.select("device_id")
    return columns.fill_null_all(
        join_feature_blocks(device_ids, first_phones(data), event_counts(data))
    )


FILL_NULL_ALL_SQL = f"""WITH {PHONES_CTE}, {EVENT_COUNTS_CTE}
SELECT device_id, coalesce(phone_brand, '-1') AS phone_brand, coalesce(device_model, '-1') AS device_model,
       coalesce(counts, -1) AS counts
FROM train_devices LEFT JOIN phones USING (device_id) LEFT JOIN event_counts USING (device_id)"""


def fill_null_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training device's phone columns and event count, filling only null counts with 0."""
    data = open_dataset(spark, folder)
    device_ids = data.train_devices.select("device_id")
    return columns.fill_null_column(
        join_feature_blocks(device_ids, first_phones(data), event_counts(data)),
        "counts",
        0,
    )


FILL_NULL_COLUMN_SQL = f"""WITH {PHONES_CTE}, {EVENT_COUNTS_CTE}
SELECT device_id, phone_brand, device_model, coalesce(counts, 0) AS counts
FROM train_devices LEFT JOIN phones USING (device_id) LEFT JOIN event_counts USING (device_id)"""
