"""Add group-level aggregates to every row of a group.

A window partitioned by the key would send a whole group to one task. These operators aggregate
first and join the results back instead. A row with a null key belongs to no group and gets null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.operators.joins import lookup_join


def with_group_totals(
    df: DataFrame,
    key: str,
    agg_exprs: Mapping[str, Column],
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per named aggregate, computed over the row's group."""
    agg_df = df.groupBy(column(key)).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return lookup_join(df, agg_df, key, skew_from=skew_from).select(
        *map(column, [*df.columns, *agg_exprs])
    )


def window_count(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Add the per-group count of non-null `value_col` values."""
    return with_group_totals(df, key, {output_col: F.count(column(value_col))})


def window_sum(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Add the per-group sum of `value_col`."""
    return with_group_totals(df, key, {output_col: F.sum(column(value_col))})


def window_count_masked(
    df: DataFrame,
    key: str,
    value_col: str,
    masks: Mapping[str, Column],
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """For each named mask, add the per-group count of non-null `value_col` values in rows matching the mask.

    Rows that do not match a mask get null in its column. All masks share one aggregation and one join.
    """
    count_exprs = {
        name: F.count(F.when(mask, column(value_col))) for name, mask in masks.items()
    }
    with_counts_df = with_group_totals(df, key, count_exprs, skew_from)
    return with_counts_df.withColumns(
        {name: F.when(mask, column(name)) for name, mask in masks.items()}
    )
