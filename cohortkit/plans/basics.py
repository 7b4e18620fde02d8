"""Projections, lookups, counts and row numbering on individual tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.devices import (
    TARGET_LEAKAGE_COLUMNS,
    event_counts,
    first_phones,
    join_feature_blocks,
)
from cohortkit.functions.text import as_category, concat_text, format_timestamp_column
from cohortkit.operators import aggregates, columns, joins, ordering, windows
from cohortkit.operators.columns import stack_tables
from cohortkit.plans.sql_parts import EVENT_COUNTS_CTE, PHONES_CTE
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.sources.dataset import open_dataset


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the device ID and event ID of each event. Only these two columns are read."""
    return columns.select_columns(
        open_dataset(spark, folder).device_events, ["device_id", "event_id"]
    )


SELECT_COLUMNS_SQL = "SELECT device_id, event_id FROM device_events"


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training devices without the columns that leak their demographic group."""
    return columns.drop_columns(
        open_dataset(spark, folder).train_devices, TARGET_LEAKAGE_COLUMNS
    )


DROP_COLUMNS_SQL = "SELECT device_id, demo_group, row_ord FROM train_devices"


def split_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, label and phone features of each training device, excluding target leakage columns."""
    data = open_dataset(spark, folder)
    devices = join_feature_blocks(
        data.train_devices.drop("row_ord"), first_phones(data)
    )
    return columns.split_label(
        devices, "device_id", "demo_group", TARGET_LEAKAGE_COLUMNS
    )


SPLIT_LABEL_SQL = f"""WITH {PHONES_CTE}
SELECT device_id, demo_group AS label, phone_brand, device_model
FROM train_devices LEFT JOIN phones USING (device_id)"""


def lookup_by_key(spark: SparkSession, folder: str, event_id: int = 16) -> DataFrame:
    """Return the rows for one event and all rows for its device. Both ID filters are pushed down to the scan."""
    events = open_dataset(spark, folder).device_events
    event_rows = columns.lookup_by_key(events, "event_id", event_id)
    device_id = event_rows.agg(F.max("device_id")).first()[0]
    device_rows = columns.lookup_by_key(events, "device_id", device_id)
    return stack_tables({"event_id": event_rows, "device_id": device_rows}, "found_by")


LOOKUP_BY_KEY_SQL = """
SELECT 'event_id' AS found_by, * FROM device_events WHERE event_id = 16
UNION ALL
SELECT 'device_id', * FROM device_events
WHERE device_id IN (SELECT device_id FROM device_events WHERE event_id = 16)"""


def string_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the brand and model of each phone record. The result is null if either is null."""
    phones = open_dataset(spark, folder).device_brands
    return phones.select(
        "row_ord",
        "device_id",
        concat_text("phone_brand", "device_model").alias("phone"),
    )


STRING_CONCAT_SQL = (
    "SELECT row_ord, device_id, phone_brand || device_model AS phone FROM device_brands"
)


def cast_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Return the app labels with `label_id` cast to string so that encoders treat it as categorical."""
    return open_dataset(spark, folder).app_labels.withColumn(
        "label_id", as_category(F.col("label_id"))
    )


CAST_TO_STRING_SQL = "SELECT app_id, label_id::VARCHAR AS label_id FROM app_labels"


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Format each event's timestamp with the minute-precision pattern used in output file names."""
    events = open_dataset(spark, folder).device_events
    return events.select(
        "event_id", format_timestamp_column(F.col("event_ts")).alias("stamp")
    )


FORMAT_TIMESTAMP_SQL = "SELECT event_id, strftime(event_ts, '%Y-%m-%d_%HHr-%MMin') AS stamp FROM device_events"


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the event rows for each device with events."""
    return event_counts(open_dataset(spark, folder))


COUNT_BY_KEY_SQL = f"WITH {EVENT_COUNTS_CTE} SELECT * FROM event_counts"


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event row with the event row count for its device."""
    events = open_dataset(spark, folder).device_events.select("event_id", "device_id")
    return windows.window_count(events, "device_id", "event_id", "counts")


WINDOW_COUNT_SQL = """
SELECT event_id, device_id,
       CASE WHEN device_id IS NOT NULL THEN count(*) OVER (PARTITION BY device_id) END AS counts
FROM device_events"""


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's first whole phone row, in source file order."""
    return aggregates.first_per_key(
        open_dataset(spark, folder).device_brands, "device_id", "row_ord"
    )


DEDUP_FIRST_SQL = """
SELECT device_id, row_ord, phone_brand, device_model FROM device_brands
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY row_ord) = 1"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct phone brands, including null."""
    return aggregates.distinct_values(
        open_dataset(spark, folder).device_brands, "phone_brand"
    )


DISTINCT_VALUES_SQL = "SELECT DISTINCT phone_brand FROM device_brands"

_DISTINCT_COUNT_COLUMNS = [
    ("device_events", "device_id"),
    ("train_devices", "device_id"),
    ("device_brands", "device_id"),
    ("app_events", "app_id"),
    ("label_categories", "category"),
]


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of devices, apps and categories. Null counts as one value."""
    data = open_dataset(spark, folder)
    counts = {
        (table, name): aggregates.count_distinct(data[table], name)
        for table, name in _DISTINCT_COUNT_COLUMNS
    }
    return stack_tables(counts, "table_name", "column_name")


COUNT_DISTINCT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_distinct
        FROM (SELECT DISTINCT {name} FROM {table})"""
    for table, name in _DISTINCT_COUNT_COLUMNS
)

_FREQUENCY_SOURCES = {
    "phone_brand": "device_brands",
    "device_id": "device_events",
    "app_id": "app_events",
}


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each brand, device with events, and app. Null gets its own row."""
    data = open_dataset(spark, folder)
    counts = {
        name: aggregates.value_counts(data[table], name).select(
            as_category(F.col(name)).alias("item"), "n"
        )
        for name, table in _FREQUENCY_SOURCES.items()
    }
    return stack_tables(counts, "column_name")


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS item, count(*) AS n FROM {table} GROUP BY {name}"
    for name, table in _FREQUENCY_SOURCES.items()
)

_VOCABULARY_SOURCES = {
    "label_id": "app_labels",
    "app_id": "app_events",
    "device_id": "device_events",
}


def sorted_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build zero-indexed vocabularies of labels, apps and devices with events, each in its type's native sort order."""
    data = open_dataset(spark, folder)

    def build_vocabulary(name: str) -> tuple[str, DataFrame]:
        vocabulary = ordering.sorted_vocabulary(data[_VOCABULARY_SOURCES[name]], name)
        return name, vocabulary.select(
            as_category(F.col("value")).alias("item"), "code"
        )

    return stack_tables(
        dict(map_concurrently(spark, build_vocabulary, _VOCABULARY_SOURCES)),
        "column_name",
    )


SORTED_VOCABULARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS item, row_number() OVER (ORDER BY {name}) - 1 AS code
        FROM (SELECT DISTINCT {name} FROM {table} WHERE {name} IS NOT NULL)"""
    for name, table in _VOCABULARY_SOURCES.items()
)


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the first `n` training devices in source file order."""
    return ordering.head(
        open_dataset(spark, folder).train_devices, ["row_ord", "device_id"], n
    ).drop("row_ord")


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_ord, device_id) - 1 AS pos, device_id, gender, age, demo_group
FROM train_devices QUALIFY pos < 5"""


def zip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Join test device IDs to phone records by row position only."""
    data = open_dataset(spark, folder)
    phones = data.device_brands.drop("device_id")
    zipped = joins.zip_columns(
        data.test_devices, ["row_ord", "device_id"], phones, ["row_ord"]
    )
    return zipped.select(
        "pos", "left.device_id", "right.phone_brand", "right.device_model"
    )


ZIP_COLUMNS_SQL = """
SELECT pos, device_id, phone_brand, device_model
FROM (SELECT row_number() OVER (ORDER BY row_ord, device_id) - 1 AS pos, device_id FROM test_devices)
FULL JOIN (SELECT row_number() OVER (ORDER BY row_ord) - 1 AS pos, phone_brand, device_model FROM device_brands)
USING (pos)"""
