"""Helpers for building row keys when ids may be null or non-unique, and for avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null struct join key from the id (in field `id`) and a hash of the content columns.

    Only duplicate rows share a key. Keys sort by id, with null ids last.
    """
    content_hash = F.xxhash64(
        *[
            part
            for name in content_cols
            for part in (column(name), column(name).isNull())
        ]
    )
    fields = {
        "unnamed": column(id_col).isNull(),
        "id": column(id_col),
        "content": content_hash,
    }
    # Make the fields nullable to match the schema of a materialized key. Otherwise joining the two would add a cast
    # and reshuffle the texts, even though they are already partitioned by this key.
    return F.struct(
        *(F.nullif(value, F.lit(None)).alias(name) for name, value in fields.items())
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it differs from every column in `df`, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = "_" + name
    return name
