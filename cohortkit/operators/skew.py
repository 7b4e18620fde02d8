"""Detect hot keys that cause join skew and mitigate them with salting."""

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cohortkit.functions.names import column
from cohortkit.operators.ordering import row_offset_in_partition
from cohortkit.operators.sketches import frequent_values_of_each
from cohortkit.runtime.session import get_shuffle_partitions

# Keys below this share of rows are left to adaptive query execution (AQE), capping the hot keys at 2 / share.
MIN_HOT_SHARE = 0.0005

# Salt buckets are hashed to arbitrary tasks. Over-splitting by this factor balances the load when they collide.
_SKEW_GRANULARITY = 8

# AQE sizes tasks by compressed bytes and never adds tasks. Narrow rows take many times that size in memory.
ROWS_PER_TASK = 500_000

# Column added by `repartition_with_salt` to identify the salt buckets of a hot key.
SALT_COLUMN = "_piece"

_REPRODUCIBLE_TYPES = (
    IntegralType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Hot keys per DataFrame and column, cached for the DataFrame's lifetime. None marks a column not yet profiled.
_key_stats_cache: WeakKeyDictionary[DataFrame, dict[str, dict | None]] = (
    WeakKeyDictionary()
)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.files.maxPartitionBytes`."""
    return (
        _estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return the salt bucket count for each key with more than half the rows of an average shuffle partition.

    The first call for a DataFrame scans its key columns and shuffles only sketches. Null can be a hot key.
    """
    key_stats = _key_stats_cache.setdefault(df, {})
    if key_stats.get(key) is None:
        key_cols = list(
            dict.fromkeys(
                [
                    key,
                    *(name for name, stats in list(key_stats.items()) if stats is None),
                ]
            )
        )
        bucket_share = 0.5 / get_shuffle_partitions(df.sparkSession)
        frequency_rows = frequent_values_of_each(
            df, key_cols, max(bucket_share, MIN_HOT_SHARE)
        ).collect()
        for name in key_cols:
            skew_ratios = {
                item.value: item.share / bucket_share
                for row in frequency_rows
                for item in row[name]
            }
            key_stats[name] = {
                value: _SKEW_GRANULARITY << math.ceil(math.log2(n))
                for value, n in skew_ratios.items()
                if n > 1
            }
    return dict(key_stats[key])


def register_join_keys(df: DataFrame, *keys: str) -> None:
    """Register join keys so that one scan profiles them all when any of them is first checked for skew."""
    for key in keys:
        _key_stats_cache.setdefault(df, {}).setdefault(key, None)


def _salt_bucket_count(key: str, bucket_counts: Mapping[Any, int]) -> Column:
    keys_by_count = defaultdict(list)
    for value in bucket_counts.keys() - {None}:
        keys_by_count[bucket_counts[value]].append(value)
    # Bucket counts are powers of two, so each row needs only a few set lookups regardless of the number of hot keys.
    count_expr = F.when(column(key).isNull(), bucket_counts.get(None, 1))
    for n_buckets, values in keys_by_count.items():
        count_expr = count_expr.when(column(key).isin(values), n_buckets)
    return count_expr.otherwise(1)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that bounds the rows per task. `df` should be cheap to count."""
    return max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_with_salt(
    df: DataFrame, key: str, salt_by: str, n_tasks: int, skew_from: DataFrame
) -> DataFrame:
    """Repartition once for all downstream aggregations and windows whose keys include `key` and `SALT_COLUMN`.

    Adds `SALT_COLUMN`. Rows with the same key stay co-located so they compress well. Only keys that are hot in
    `skew_from` are salted, and their rows with the same `salt_by` value still share a salt bucket.
    """
    scale_factor = max(n_tasks // get_shuffle_partitions(df.sparkSession), 1)
    bucket_counts = {
        value: n_buckets * scale_factor
        for value, n_buckets in hot_keys(skew_from, key).items()
    }
    if not bucket_counts:
        return df.repartition(n_tasks, column(key)).withColumn(SALT_COLUMN, F.lit(0))
    salted_df = df.withColumn(
        SALT_COLUMN,
        F.pmod(F.xxhash64(column(salt_by)), _salt_bucket_count(key, bucket_counts)),
    )
    return salted_df.repartition(n_tasks, column(key), SALT_COLUMN)


def salt_hot_keys(
    df: DataFrame, key: str, bucket_counts: Mapping[Any, int], salt_col: str
) -> DataFrame:
    """Add a salt column that distributes each hot key's rows across its salt buckets.

    Within each partition, hot-key rows are sorted by content hash and assigned to buckets round-robin. This
    spreads even exact duplicates. It is also deterministic: a task retried after executor loss sends the same
    rows to each bucket regardless of input order.
    """
    if not bucket_counts:
        return df.withColumn(salt_col, F.lit(0))
    hashable_fields = [
        field for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    stable_cols = [
        field.name
        for field in hashable_fields
        if isinstance(field.dataType, _REPRODUCIBLE_TYPES)
    ]
    # Other values, such as sums of doubles, may differ when recomputed, so they are used only as tiebreakers.
    col_groups = filter(
        None,
        [
            stable_cols,
            [field.name for field in hashable_fields if field.name not in stable_cols],
        ],
    )
    n_buckets = _salt_bucket_count(key, bucket_counts)
    sort_keys = [
        F.when(n_buckets > 1, F.xxhash64(*_with_null_flags(col_names)))
        for col_names in col_groups
    ]
    round_robin_index = F.spark_partition_id() + row_offset_in_partition(
        F.monotonically_increasing_id()
    )
    return df.sortWithinPartitions(*sort_keys).withColumn(
        salt_col, (round_robin_index % n_buckets).cast("int")
    )


def _with_null_flags(col_names: list[str]) -> list[Column]:
    """Pair each column with a null flag. Hashing skips nulls, so (1, null) and (null, 1) would otherwise collide."""
    return [
        expr for name in col_names for expr in (column(name), column(name).isNull())
    ]


def replicate_hot_keys(
    df: DataFrame, key: str, bucket_counts: Mapping[Any, int], salt_col: str
) -> DataFrame:
    """Replicate each hot key's rows once per salt bucket so they join to every row salted by `salt_hot_keys`."""
    return df.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), _salt_bucket_count(key, bucket_counts) - 1)),
    )
