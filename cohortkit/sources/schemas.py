"""Schema definitions for the input tables.

`device_id` is a string because its 19 digits exceed double precision and leading zeros are significant.
`row_ord` is a row's position in its source file and is the only row ordering the library uses.
"""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_FLAG = IntegerType()
_DOUBLE = DoubleType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "train_devices": _schema(
        device_id=_TEXT, gender=_TEXT, age=ByteType(), demo_group=_TEXT, row_ord=_LONG
    ),
    "test_devices": _schema(device_id=_TEXT, row_ord=_LONG),
    "device_brands": _schema(
        row_ord=_LONG, device_id=_TEXT, phone_brand=_TEXT, device_model=_TEXT
    ),
    "device_events": _schema(
        event_id=_LONG,
        device_id=_TEXT,
        event_ts=TimestampNTZType(),
        longitude=_DOUBLE,
        latitude=_DOUBLE,
    ),
    "app_events": _schema(
        event_id=_LONG, app_id=_LONG, is_installed=_FLAG, is_active=_FLAG
    ),
    "app_labels": _schema(app_id=_LONG, label_id=_LONG),
    "label_categories": _schema(label_id=_LONG, category=_TEXT, game=_FLAG),
    "csv_lines": _schema(row_ord=_LONG, feed=_TEXT, file_name=_TEXT, line_text=_TEXT),
}

DEVICE_LISTS = ("train_devices", "test_devices")
SUPPORT_TABLES = (
    "device_brands",
    "device_events",
    "app_events",
    "app_labels",
    "label_categories",
)
INPUT_TABLES = DEVICE_LISTS + SUPPORT_TABLES

# The template has no fixed schema: device_id is followed by one column per class.
TEMPLATE = "submission_template"

# File and column names in the raw CSV exports; the first file found is used.
RAW_FILE_NAMES = {
    "train_devices": ("gender_age_train.csv",),
    "test_devices": ("gender_age_test.csv",),
    "device_brands": ("phone_brand_device_model.csv",),
    "device_events": ("events.csv",),
    "label_categories": ("label_categories_v2.csv",),
    TEMPLATE: ("sample_submission.csv",),
}
RAW_COLUMN_NAMES = {"demo_group": "group", "event_ts": "timestamp"}

# Required columns for each feed's incoming files.
FEED_SCHEMAS = {
    "train": _schema(device_id=_TEXT, gender=_TEXT, age=ByteType(), group=_TEXT),
    "brands": _schema(device_id=_TEXT, phone_brand=_TEXT, device_model=_TEXT),
    "events": SCHEMAS["device_events"],
}


def template_schema(columns: list[str]) -> StructType:
    """Build the submission template schema: `device_id`, then one probability column per class."""
    return _schema(
        device_id=_TEXT, **{name: _DOUBLE for name in columns if name != "device_id"}
    )
