"""Data quality audits: input table profiles, join cardinality and feature coverage."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.features import reports
from cohortkit.features.devices import (
    PHONE_COLUMNS,
    first_phones,
    filter_by_split,
    get_all_devices,
    join_feature_blocks,
)
from cohortkit.operators import profiling
from cohortkit.operators.columns import filter_equals, stack_tables
from cohortkit.operators.joins import fanout_join, lookup_join
from cohortkit.operators.probes import Probes
from cohortkit.plans.sql_parts import (
    APP_ENTRIES_CTE,
    EVENT_ENTRY_COUNTS_CTE,
    LISTED_DEVICES_CTE,
    PHONES_CTE,
)
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import open_dataset
from cohortkit.sources.schemas import INPUT_TABLES, SCHEMAS


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the seven input tables: data type, table dimensions and non-missing value count."""
    data = open_dataset(spark, folder)
    return stack_tables(
        {name: profiling.table_profile(data[name]) for name in INPUT_TABLES},
        "table_name",
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS pos,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows, {len(SCHEMAS[table])} AS n_columns,
               count({field.name}) FILTER (typeof({field.name}) <> 'DOUBLE' OR {field.name}::VARCHAR NOT LIKE '%nan')
                   AS n_filled
        FROM {table}"""
    for table in INPUT_TABLES
    for position, field in enumerate(SCHEMAS[table])
)

_CANDIDATE_KEYS = {
    "train_devices": ["device_id"],
    "test_devices": ["device_id"],
    "device_brands": ["device_id"],
    "device_events": ["event_id"],
    "app_events": ["event_id", "app_id"],
    "app_labels": ["app_id", "label_id"],
    "label_categories": ["label_id"],
}


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates and nulls in each input table's candidate key."""
    data = open_dataset(spark, folder)
    key_stats = {
        name: profiling.key_uniqueness(data[name], *key)
        for name, key in _CANDIDATE_KEYS.items()
    }
    return stack_tables(key_stats, "table_name")


KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, n_rows, (n_rows - keyed_rows)::BIGINT AS n_null_key_rows,
               n_keys, n_repeated_keys, max_rows_per_key, n_keys = n_rows AS is_unique
        FROM (SELECT (SELECT count(*) FROM {table}) AS n_rows, coalesce(sum(n), 0) AS keyed_rows, count(*) AS n_keys,
                     count(*) FILTER (n > 1) AS n_repeated_keys, coalesce(max(n), 0) AS max_rows_per_key
              FROM (SELECT count(*) AS n FROM {table} WHERE {" IS NOT NULL AND ".join(key)} IS NOT NULL
                    GROUP BY {", ".join(key)}))"""
    for table, key in _CANDIDATE_KEYS.items()
)

_FEATURE_JOINS = [
    ("train_devices", "device_brands", "device_id"),
    ("test_devices", "device_brands", "device_id"),
    ("train_devices", "device_events", "device_id"),
    ("test_devices", "device_events", "device_id"),
    ("device_events", "app_events", "event_id"),
    ("app_events", "app_labels", "app_id"),
    ("app_labels", "label_categories", "label_id"),
]


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report input and output row counts, fan-out and unmatched rows for each join in the feature pipeline."""
    data = open_dataset(spark, folder)
    audits = {
        (left, right): profiling.join_audit(data[left], data[right], key)
        for left, right, key in _FEATURE_JOINS
    }
    return stack_tables(audits, "left_table", "right_table")


JOIN_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{left}' AS left_table, '{right}' AS right_table,
               (SELECT count(*) FROM {left}) AS n_left, (SELECT count(*) FROM {right}) AS n_right,
               (SELECT count(*) FROM {left} LEFT JOIN {right} USING ({key})) AS n_joined,
               (SELECT count(*) FROM {left} ANTI JOIN {right} USING ({key})) AS n_left_unmatched,
               (SELECT count(*) FROM {right} ANTI JOIN {left} USING ({key})) AS n_right_unmatched,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count(*) AS n FROM {right} SEMI JOIN {left} USING ({key}) GROUP BY {key}))
                   AS max_matches""" for left, right, key in _FEATURE_JOINS
)


def stage_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Collect row and column counts at four steps of the label join in a single run."""
    data = open_dataset(spark, folder)
    probes = Probes(spark)
    df = probes.watch("input", data.app_events)
    df = probes.watch(
        "labelled",
        fanout_join(df, data.app_labels, "app_id", skew_from=data.app_events),
    )
    df = probes.watch(
        "categorised",
        lookup_join(df, data.label_categories, "label_id", skew_from=data.app_labels),
    )
    df = probes.watch("installed", filter_equals(df, {"is_installed": 1}))
    df.write.format("noop").mode("append").save()
    return probes.readings().drop("column_types")


STAGE_PROBE_SQL = f"""WITH {APP_ENTRIES_CTE}
SELECT 'input' AS stage, count(*) AS n_rows, 4 AS n_columns FROM app_events
UNION ALL SELECT 'labelled', count(*), 5 FROM app_events LEFT JOIN app_labels USING (app_id)
UNION ALL SELECT 'categorised', count(*), 7 FROM entries
UNION ALL SELECT 'installed', count(*), 7 FROM entries WHERE is_installed = 1"""


def device_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices by train/test membership and available feature groups."""
    return reports.device_coverage(open_dataset(spark, folder))


DEVICE_COVERAGE_SQL = """
WITH senders AS (SELECT * FROM device_events WHERE device_id IS NOT NULL),
devices AS (
    SELECT device_id FROM train_devices UNION SELECT device_id FROM test_devices
    UNION SELECT device_id FROM device_brands UNION SELECT device_id FROM senders),
flags AS (
    SELECT device_id IN (SELECT device_id FROM train_devices) AS in_train,
           device_id IN (SELECT device_id FROM test_devices) AS in_test,
           device_id IN (SELECT device_id FROM device_brands) AS has_phone,
           device_id IN (SELECT device_id FROM senders) AS has_events,
           device_id IN (SELECT device_id FROM senders JOIN app_events USING (event_id) WHERE app_id IS NOT NULL)
               AS has_apps
    FROM devices)
SELECT *, count(*) AS n_devices FROM flags GROUP BY ALL"""


def brand_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with conflicting phone records, showing what keep-first deduplication discards."""
    return reports.brand_conflicts(open_dataset(spark, folder))


BRAND_CONFLICTS_SQL = """
WITH ranked AS (
    SELECT device_id, phone_brand, device_model, row_number() OVER (device ORDER BY min(row_ord)) AS place,
           (sum(count(*)) OVER device)::BIGINT AS n_rows, count(*) OVER device AS n_phones
    FROM device_brands GROUP BY device_id, phone_brand, device_model WINDOW device AS (PARTITION BY device_id))
SELECT device_id, kept.n_rows, kept.n_phones, kept.phone_brand AS kept_brand, kept.device_model AS kept_model,
       other.phone_brand AS other_brand, other.device_model AS other_model
FROM ranked kept JOIN ranked other USING (device_id) WHERE kept.place = 1 AND other.place = 2"""


def heaviest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 events that produce the most rows in the label join, with their devices."""
    return reports.heaviest_events(open_dataset(spark, folder), 100)


HEAVIEST_EVENTS_SQL = f"""WITH {EVENT_ENTRY_COUNTS_CTE}
SELECT (row_number() OVER (ORDER BY appcounts DESC, event_id))::INT AS place, event_id, device_id, n_apps, appcounts
FROM event_entries JOIN (SELECT event_id, count(app_id) AS n_apps FROM app_events GROUP BY event_id) USING (event_id)
LEFT JOIN (SELECT DISTINCT event_id, device_id FROM device_events) USING (event_id)
WHERE n_apps > 0 QUALIFY place <= 100"""


def train_test_value_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure train/test distribution shift in brands and models, and count test devices with unseen values."""
    data = open_dataset(spark, folder)
    devices = materialize(
        join_feature_blocks(get_all_devices(data), first_phones(data)).select(
            "split", *PHONE_COLUMNS
        )
    )
    train = filter_by_split(devices, "train")
    test = filter_by_split(devices, "test")
    shifts = stack_tables(
        {name: profiling.value_shift(train, test, name) for name in PHONE_COLUMNS},
        "column_name",
    )
    return shifts.withColumnRenamed("n_unseen_rows", "n_unseen_devices")


TRAIN_TEST_VALUE_SHIFT_SQL = f"WITH {LISTED_DEVICES_CTE}, {PHONES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (train > 0) AS n_train_values,
               count(*) FILTER (test > 0) AS n_test_values, count(*) FILTER (train = 0) AS n_unseen_values,
               coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS n_unseen_devices, sum(abs(gap)) / 2 AS distance
        FROM (SELECT *, train / nullif(sum(train) OVER (), 0) - test / nullif(sum(test) OVER (), 0) AS gap
              FROM (SELECT count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test
                    FROM listed JOIN phones USING (device_id) WHERE {name} IS NOT NULL GROUP BY {name}))"""
    for name in PHONE_COLUMNS
)


def category_reach_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reach and lift of each app category per demographic group."""
    return reports.category_reach_by_group(open_dataset(spark, folder))


CATEGORY_REACH_BY_GROUP_SQL = f"""WITH {APP_ENTRIES_CTE},
active AS (
    SELECT device_id, demo_group, count(*) OVER (PARTITION BY demo_group) AS group_size, count(*) OVER () AS everyone
    FROM train_devices SEMI JOIN device_events USING (device_id)),
reached AS (
    SELECT category, demo_group, group_size, everyone, count(DISTINCT device_id) AS n_devices
    FROM active JOIN device_events USING (device_id) JOIN entries USING (event_id)
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT category, demo_group, n_devices, n_devices / group_size AS reach,
       (n_devices / group_size) / (sum(n_devices) OVER (PARTITION BY category) / everyone) AS lift
FROM reached"""
