"""Row indexes, ranks and top-N rows. Ordering always uses explicit columns, never the storage order."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.runtime.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores the row offset within its partition.
_ROW_OFFSET_BITS = 33


def row_offset_in_partition(row_id: Column) -> Column:
    """Extract the zero-based row offset within a partition from a `monotonically_increasing_id`."""
    return row_id.bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "pos"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order.

    A global `row_number` would run in a single task. Instead, the data is sorted into range partitions,
    and each is numbered by its own task and offset by the sizes of the preceding partitions. The sorted
    DataFrame is materialized first, so the indexes stay stable when the result is reused.
    """
    sorted_df = _materialize_range_partitions(df, order_by, output_col)
    return sorted_df.withColumn(
        output_col,
        _partition_prefix_sum(sorted_df, output_col, F.lit(1))
        + row_offset_in_partition(F.col(output_col)),
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer column, using the same approach as `add_row_index`."""
    sorted_df = _materialize_range_partitions(df, order_by, output_col)
    local_sum = F.sum(column(value_col)).over(
        Window.partitionBy(_partition_index(output_col)).orderBy(output_col)
    )
    return sorted_df.withColumn(
        output_col,
        _partition_prefix_sum(sorted_df, output_col, column(value_col)) + local_sum,
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], row_id_col: str
) -> DataFrame:
    return materialize(
        df.orderBy(*order_by).withColumn(row_id_col, F.monotonically_increasing_id())
    )


def _partition_index(row_id_col: str) -> Column:
    return F.shiftright(row_id_col, _ROW_OFFSET_BITS).cast("int")


def _partition_prefix_sum(
    sorted_df: DataFrame, row_id_col: str, value: Column
) -> Column:
    totals = dict(
        sorted_df.groupBy(_partition_index(row_id_col)).agg(F.sum(value)).collect()
    )
    offsets = itertools.accumulate(
        (totals.get(index) or 0 for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        _partition_index(row_id_col)
    ]


def head(
    df: DataFrame, order_by: Sequence[Column | str], n: int = 5, output_col: str = "pos"
) -> DataFrame:
    """Return the first `n` rows in the given order, with a zero-based row index as the first column.

    Each partition emits only its own top `n` rows, which avoids a full sort.
    """
    row_index = (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_index.alias(output_col), "*")


def sorted_vocabulary(df: DataFrame, col_name: str) -> DataFrame:
    """Return a column's distinct non-null values as `value`, with their zero-based rank as `code`.

    Numbers sort numerically and strings by code point. The vocabulary is not collected to the driver.
    """
    values_df = df.select(column(col_name).alias("value")).dropna().distinct()
    return add_row_index(values_df, ["value"], "code")
