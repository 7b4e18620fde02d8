"""Projections, filters and null filling. None of them shuffles, and the filters support predicate pushdown."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cohortkit.functions.names import column, quote_identifier


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from the table."""
    existing_cols = table.columns
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"unknown columns {missing_cols}; the table has {existing_cols}"
        )


def select_columns(table: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Select the named columns in the given order. An empty list selects all columns."""
    require_columns(table, names)
    return table.select(*map(column, names)) if names else table


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise on unknown names so that a typo cannot leak a column."""
    require_columns(table, names)
    return table.drop(*names)


def split_label(
    table: DataFrame, key: str, target: str, leakage_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the training columns: the key, the target as `label`, then all others except `leakage_cols`."""
    feature_cols = drop_columns(table, [key, target, *leakage_cols]).columns
    return table.select(
        column(key), column(target).alias("label"), *map(column, feature_cols)
    )


def filter_equals(table: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Keep the rows in which every named column equals its given value. Nulls never match.

    String columns are always compared as strings, so the ID 7 does not match the ID 007.
    """
    require_columns(table, values)

    def build_condition(name: str, value: Any) -> Column:
        is_string = isinstance(table.schema[name].dataType, StringType)
        return column(name) == (
            F.lit(value).cast("string") if is_string else F.lit(value)
        )

    conditions = (build_condition(name, value) for name, value in values.items())
    return table.where(functools.reduce(operator.and_, conditions, F.lit(True)))


def lookup_by_key(table: DataFrame, key: str, value: Any) -> DataFrame:
    """Return all rows matching an integer or string ID."""
    return filter_equals(table, {key: value})


def fill_null_all(
    table: DataFrame, value: int = -1, exclude: Sequence[str] = ()
) -> DataFrame:
    """Fill null and NaN with `value` in numeric columns, and null with its string form in string columns."""

    def fill_missing(field: StructField) -> Column:
        expr = column(field.name)
        fill_value = F.lit(value).cast(field.dataType)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            expr = F.nanvl(expr, fill_value)
        if isinstance(field.dataType, (NumericType, StringType)):
            expr = F.coalesce(expr, fill_value)
        return expr.alias(field.name)

    return table.select(
        *(
            column(f.name) if f.name in exclude else fill_missing(f)
            for f in table.schema
        )
    )


def fill_null_column(table: DataFrame, col_name: str, value: Any = 0) -> DataFrame:
    """Fill the missing values in one column."""
    require_columns(table, [col_name])
    return table.fillna({quote_identifier(col_name): value})


def stack_tables(tables: Mapping[Any, DataFrame], *tag_cols: str) -> DataFrame:
    """Union tables, prepending tag columns that identify each row's source table.

    A table's key in the mapping is its tag, or a tuple of tags if there are several tag columns.
    Missing columns are filled with null.
    """

    def add_tags(tags: Any, table: DataFrame) -> DataFrame:
        tags = tags if isinstance(tags, tuple) else (tags,)
        return table.select(
            *(F.lit(tag).alias(name) for tag, name in zip(tags, tag_cols, strict=True)),
            "*",
        )

    return union_all(add_tags(tags, table) for tags, table in tables.items())


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids the Python tasks that a list would need."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
