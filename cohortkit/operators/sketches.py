"""Approximate aggregates. Each task emits a fixed-size sketch instead of shuffling its keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortkit.functions.arithmetic import total
from cohortkit.functions.names import column

# Distinct-count sketches of 2^14 entries have a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14

# A frequent-items sketch with m counters has an error below 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5

_MERGE_GROUPS = 512


def _hash_non_null(col_name: str) -> Column:
    """Hash non-null values, since sketches support only a few types and ignore empty strings."""
    return F.when(column(col_name).isNotNull(), F.xxhash64(column(col_name)))


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column into a compact HyperLogLog sketch that can be merged with `hll_union_agg`."""
    return F.hll_sketch_agg(_hash_non_null(col_name), SKETCH_BITS)


def _group_partitions_for_merge(table: DataFrame) -> GroupedData:
    """Group input partitions for a two-level merge. A large scan yields too many sketches to merge in one task."""
    return table.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))


def approx_distinct_counts(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per named column with its exact non-null count `n_filled` and `approx_distinct`, in one scan.

    Theta sketches estimate from the smallest hashes, so duplicates and row order do not affect the result.
    """
    partial_aggs, metrics = [], []
    for index, name in enumerate(names):
        count_col = f"filled_{index}"
        sketch_col = f"sketch_{index}"
        partial_aggs += [
            F.count(column(name)).alias(count_col),
            F.theta_sketch_agg(_hash_non_null(name), SKETCH_BITS).alias(sketch_col),
        ]
        estimate = F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_BITS))
        metrics.append(F.struct(F.lit(name), total(count_col), estimate))
    merged_df = (
        _group_partitions_for_merge(table.select(*map(column, names)))
        .agg(*partial_aggs)
        .agg(F.array(*metrics).alias("figures"))
    )
    return merged_df.select(
        F.inline("figures").alias("column_name", "n_filled", "approx_distinct")
    )


def frequent_values(
    table: DataFrame, col_name: str, min_share: float, include_nulls: bool = False
) -> DataFrame:
    """Find values with a relative frequency of at least `min_share` in one scan. Nulls are ignored by default.

    Returns `value`, `approx_rows` and `share`. The estimation error is below `min_share` / 5.
    Every value that reaches `min_share` is returned and none below half of it is,
    so there are at most 2 / `min_share` rows.
    """
    values_df = table.select(column(col_name))
    filtered_df = (
        values_df if include_nulls else values_df.filter(column(col_name).isNotNull())
    )
    return frequent_values_of_each(filtered_df, [col_name], min_share).select(
        F.inline(column(col_name))
    )


def frequent_values_of_each(
    table: DataFrame, names: Sequence[str], min_share: float
) -> DataFrame:
    """Return one row with a `frequent_values` array per named column, counting nulls, or no rows for empty input."""
    max_items = math.ceil(2 / min_share)
    n_counters = math.ceil(5 * _FREQUENT_ITEMS_ERROR_FACTOR / min_share)
    aliases = [f"value_{index}" for index in range(len(names))]
    sketches = (
        F.expr(f"approx_top_k_accumulate({alias}, {n_counters}) AS {alias}")
        for alias in aliases
    )
    top_k_estimates = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({alias}, {n_counters}), {max_items}) AS {alias}"
        )
        for alias in aliases
    )

    def filter_frequent_items(top_k_col: str) -> Column:
        def build_item_stats(item: Column) -> Column:
            share = item["count"] / F.col("n_rows")
            return F.struct(
                item["item"].alias("value"),
                item["count"].alias("approx_rows"),
                share.alias("share"),
            )

        return F.filter(
            F.transform(top_k_col, build_item_stats),
            lambda item: item["share"] >= 0.75 * min_share,
        )

    return (
        _group_partitions_for_merge(table.select(*map(column, names)).toDF(*aliases))
        .agg(*sketches, F.count("*").alias("n_rows"))
        # Combining zero sketches raises an error; grouping by a constant makes empty input return no rows instead.
        .groupBy(F.lit("all"))
        .agg(*top_k_estimates, F.sum("n_rows").alias("n_rows"))
        .select(
            *(
                filter_frequent_items(alias).alias(name)
                for alias, name in zip(aliases, names)
            )
        )
    )


def approx_percentiles(
    table: DataFrame,
    key: str,
    col_name: str,
    percentiles: Sequence[int],
    rank_error: float = 1e-3,
) -> DataFrame:
    """Return one row per key and `pct` with the group's `n_rows` and its percentile, accurate to `rank_error`."""
    values = F.percentile_approx(
        column(col_name), [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    agg_df = table.groupBy(key).agg(
        F.count("*").alias("n_rows"), values.alias("_values")
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)), "_values")
    return agg_df.select(key, "n_rows", F.inline(pairs).alias("pct", col_name)).select(
        key, "pct", "n_rows", col_name
    )
