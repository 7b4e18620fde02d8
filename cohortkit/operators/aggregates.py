"""Grouped counts and deduplication.

Every operator here is a plain aggregate, so Spark runs a partial aggregation within each input partition.
A hot key therefore costs one shuffled row per partition, regardless of its row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column


def count_by_key(
    df: DataFrame, key: str, value_col: str, output_col: str = "n"
) -> DataFrame:
    """Count the non-null values of `value_col` for each non-null key."""
    return (
        df.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(F.count(column(value_col)).alias(output_col))
    )


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by`, nulls included. The key column comes first."""
    payload = F.struct(*(column(name) for name in df.columns if name != key))
    deduplicated_df = df.groupBy(column(key)).agg(
        F.min_by(payload, column(order_by)).alias("_first")
    )
    return deduplicated_df.select(column(key), "_first.*")


def distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return a column's distinct values, including null if present."""
    return df.select(column(col_name)).distinct()


def count_distinct(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with a column's exact distinct count as `n_distinct`. Unlike in SQL, null counts as a value."""
    return distinct_values(df, col_name).agg(F.count("*").alias("n_distinct"))


def value_counts(df: DataFrame, *names: str) -> DataFrame:
    """Return the row count `n` for each distinct value or combination of values, including null."""
    return df.groupBy(*map(column, names)).agg(F.count("*").alias("n"))
