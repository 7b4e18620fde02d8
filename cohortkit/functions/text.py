"""String helpers for concatenation, categorical casts and timestamp formatting."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp suffix for output file names, such as 2024-03-07_08Hr-48Min.
MINUTE_TIMESTAMP_FORMAT = "%Y-%m-%d_%HHr-%MMin"


def concat_text(
    first: Column | str, second: Column | str, separator: str = ""
) -> Column:
    """Concatenate two strings, returning null if either is null. Without a separator, ab + c collides with a + bc."""
    return F.concat(first, F.lit(separator), second)


def as_category(value: Column) -> Column:
    """Cast a value to string so that IDs are treated as categorical. Preserves integer precision and nulls."""
    return value.cast("string")


def format_timestamp_column(timestamp: Column) -> Column:
    """Format a timestamp column as `MINUTE_TIMESTAMP_FORMAT`, truncated to the minute.

    `date_format` would convert a timezone-naive timestamp through the session time zone and shift values
    that fall into a daylight-saving gap, so the string is built from the individual date and time fields.
    """
    hour, minute = (
        F.lpad(extract(timestamp).cast("string"), 2, "0")
        for extract in (F.hour, F.minute)
    )
    date = timestamp.cast("date").cast("string")
    return F.concat(date, F.lit("_"), hour, F.lit("Hr-"), minute, F.lit("Min"))


def format_datetime(now: datetime | None = None) -> str:
    """Format the given datetime, or the current time by default, as `MINUTE_TIMESTAMP_FORMAT`."""
    return (now or datetime.now()).strftime(MINUTE_TIMESTAMP_FORMAT)
