"""Data quality checks for tables and joins. Each returns its metrics as a small DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from cohortkit.functions.arithmetic import total
from cohortkit.functions.names import column


def _is_not_missing(field: StructField) -> Column:
    value = column(field.name)
    is_floating = isinstance(field.dataType, (FloatType, DoubleType))
    return value.isNotNull() & ~F.isnan(value) if is_floating else value.isNotNull()


def _max_or_zero(value: Column, condition: Column) -> Column:
    return F.coalesce(F.max(F.when(condition, value)), F.lit(0))


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, the table's shape and its non-null, non-NaN count."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("pos"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count_if(_is_not_missing(field)).alias("n_filled"),
        )
        for position, field in enumerate(df.schema)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for reconciling a copy with its source: rows, distinct rows, nulls and characters."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    null_count = sum(column(name).isNull().cast("bigint") for name in df.columns)
    char_count = sum(
        (F.coalesce(F.length(column(name)), F.lit(0)) for name in string_cols), F.lit(0)
    )
    row_count = F.col("_copies")
    return (
        df.groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_copies"))
        .agg(
            total(row_count).alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            total(row_count * null_count).alias("n_null_cells"),
            total(row_count * char_count).alias("n_text_chars"),
        )
    )


def key_uniqueness(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row reporting whether the columns form a unique key, along with duplicate key metrics.

    Rows with a null in any key column are counted in `n_null_key_rows` and excluded from the key metrics.
    """
    row_count = F.col("_rows")
    is_non_null_key = ~F.array_contains(
        F.array(*(column(name).isNull() for name in key_cols)), True
    )
    return (
        df.groupBy(*map(column, key_cols))
        .agg(F.count("*").alias("_rows"))
        .agg(
            total(row_count).alias("n_rows"),
            total(row_count, ~is_non_null_key).alias("n_null_key_rows"),
            F.count_if(is_non_null_key).alias("n_keys"),
            F.count_if(is_non_null_key & (row_count > 1)).alias("n_repeated_keys"),
            _max_or_zero(row_count, is_non_null_key).alias("max_rows_per_key"),
        )
        .withColumn("is_unique", F.col("n_keys") == F.col("n_rows"))
    )


def _value_counts_by_side(
    left: DataFrame, right: DataFrame, col_name: str
) -> DataFrame:
    """Return the row counts `on_left` and `on_right` for each `value` of a column shared by two DataFrames."""

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            column(col_name).alias("value"), F.lit(is_left).alias("is_left")
        )

    return (
        tag_side(left, True)
        .unionByName(tag_side(right, False))
        .groupBy("value")
        .agg(
            F.count_if("is_left").alias("on_left"),
            F.count_if(~F.col("is_left")).alias("on_right"),
        )
    )


def join_audit(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with a left join's input, output and unmatched row counts and its maximum fan-out.

    The metrics are derived from per-key row counts, so the join itself is never run.
    """
    left_count = F.col("on_left")
    right_count = F.col("on_right")
    is_matched = F.col("value").isNotNull() & (left_count > 0) & (right_count > 0)
    return _value_counts_by_side(left, right, key).agg(
        total(left_count).alias("n_left"),
        total(right_count).alias("n_right"),
        total(left_count * F.when(is_matched, right_count).otherwise(1)).alias(
            "n_joined"
        ),
        total(left_count, ~is_matched).alias("n_left_unmatched"),
        total(right_count, ~is_matched).alias("n_right_unmatched"),
        _max_or_zero(right_count, is_matched).alias("max_matches"),
    )


def value_shift(train_df: DataFrame, test_df: DataFrame, col_name: str) -> DataFrame:
    """Return one row measuring the distribution shift of a column's non-null values between train and test.

    `distance` is the total variation distance between the two distributions: 0 if they are equal,
    1 if they are disjoint, and null if either DataFrame has no values.
    """
    train_df, test_df = (
        df.filter(column(col_name).isNotNull()) for df in (train_df, test_df)
    )
    train_count = F.col("on_left")
    test_count = F.col("on_right")
    freq_diff = F.try_divide(train_count, F.lit(train_df.count())) - F.try_divide(
        test_count, F.lit(test_df.count())
    )
    return _value_counts_by_side(train_df, test_df, col_name).agg(
        F.count_if(train_count > 0).alias("n_train_values"),
        F.count_if(test_count > 0).alias("n_test_values"),
        F.count_if(train_count == 0).alias("n_unseen_values"),
        total(test_count, train_count == 0).alias("n_unseen_rows"),
        (F.sum(F.abs(freq_diff)) / 2).alias("distance"),
    )
