"""Skew-aware equi-joins.

Spark broadcasts a side that is known to be small, which avoids a shuffle. Otherwise, hot keys are
detected and only those are salted. Without hot keys, a plain join is used, which preserves its partitioning
for downstream steps. Every strategy returns the same rows, and null keys never match.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.operators.aggregates import first_per_key
from cohortkit.operators.ordering import add_row_index
from cohortkit.operators.skew import (
    fits_broadcast,
    hot_keys,
    replicate_hot_keys,
    salt_hot_keys,
)
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.session import get_shuffle_partitions
from cohortkit.runtime.workspace import materialize

JoinType = Literal["left", "inner"]

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_MATCHED = "_matched"


def prepare_small_join_side(df: DataFrame) -> DataFrame:
    """Prepare a derived DataFrame that is likely to be small for a join with a much larger one.

    The optimizer overestimates the size of aggregates and joins. Unless the estimate already fits a broadcast,
    materialize the DataFrame so that Spark sees its actual size before needlessly shuffling the larger side.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: JoinType = "left",
    skew_from: DataFrame | None = None,
    n_tasks: int = 0,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    If `df` is expensive to compute, pass a cheaper DataFrame with the same key distribution as `skew_from`.
    Streams cannot be checked for skew in advance and are joined without salting. A shuffle join uses
    `n_tasks` partitions if that exceeds the session's shuffle partition count.
    """
    if df.isStreaming or fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    salt_counts = hot_keys(df if skew_from is None else skew_from, key)
    return _salted_join(
        df,
        lookup_df.filter(column(key).isNotNull()),
        key,
        how,
        salt_counts,
        {},
        n_tasks,
    )


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: JoinType = "left",
    skew_from: DataFrame | None = None,
    salt_nulls: bool = False,
    n_tasks: int = 0,
    right_skew_from: DataFrame | None = None,
) -> DataFrame:
    """Run a one-to-many or many-to-many join, handling hot keys on either side.

    `skew_from` and `right_skew_from` replace `left` and `right` for skew detection. With `salt_nulls`, null keys
    in `left` are salted even if they are not detected as hot. See `lookup_join` for `n_tasks`.
    """
    if fits_broadcast(right):
        return left.join(right, key, how)
    left_hot_keys = hot_keys(left if skew_from is None else skew_from, key)
    right_hot_keys = hot_keys(
        right if right_skew_from is None else right_skew_from, key
    )
    right = right.filter(column(key).isNotNull())
    right_hot_keys.pop(None, None)
    if salt_nulls:
        left_hot_keys[None] = 2 * get_shuffle_partitions(left.sparkSession)
    # Salt counts multiply when a key is hot on both sides, so take the square root of each.
    for value in left_hot_keys.keys() & right_hot_keys.keys():
        left_hot_keys[value] = math.ceil(math.sqrt(left_hot_keys[value]))
        right_hot_keys[value] = math.ceil(math.sqrt(right_hot_keys[value]))
    return _salted_join(left, right, key, how, left_hot_keys, right_hot_keys, n_tasks)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: JoinType,
    left_hot_keys: Mapping[Any, int],
    right_hot_keys: Mapping[Any, int],
    n_tasks: int,
) -> DataFrame:
    def join(left_df: DataFrame, right_df: DataFrame, *join_keys: str) -> DataFrame:
        if n_tasks > get_shuffle_partitions(left_df.sparkSession):
            left_df, right_df = (
                df.repartition(n_tasks, *map(column, join_keys))
                for df in (left_df, right_df)
            )
        return left_df.join(right_df, list(join_keys), how)

    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    if not left_hot_keys and not right_hot_keys:
        return join(left, right, key)
    left = salt_hot_keys(left, key, left_hot_keys, _LEFT_SALT)
    if not right_hot_keys:
        return join(
            left,
            replicate_hot_keys(right, key, left_hot_keys, _LEFT_SALT),
            key,
            _LEFT_SALT,
        ).drop(_LEFT_SALT)

    right = salt_hot_keys(right, key, right_hot_keys, _RIGHT_SALT).withColumn(
        _MATCHED, F.lit(True)
    )
    left = replicate_hot_keys(left, key, right_hot_keys, _RIGHT_SALT)
    right = replicate_hot_keys(right, key, left_hot_keys, _LEFT_SALT)
    joined_df = join(left, right, key, _LEFT_SALT, _RIGHT_SALT)
    # A key that is hot on the right always has matches, so unmatched replicas of its left rows must be dropped.
    is_unmatched_replica = (
        column(key).isNotNull()
        & column(key).isin(list(right_hot_keys))
        & F.col(_MATCHED).isNull()
    )
    return joined_df.filter(~is_unmatched_replica).drop(
        _LEFT_SALT, _RIGHT_SALT, _MATCHED
    )


def prefilter_by_batch_keys(
    large_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Prefilter a large DataFrame for use as the right side of a left or anti join with a batch.

    Spark cannot broadcast the left side of such a join and would shuffle the entire large DataFrame. If the
    batch's keys are small enough to broadcast, a semi join drops the non-matching rows during the scan.
    """
    keys_df = batch_df.select(column(key))
    return (
        large_df.join(keys_df, key, "left_semi")
        if fits_broadcast(keys_df)
        else large_df
    )


def join_first_match(
    df: DataFrame, candidates_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Left-join the first candidate row for each key. Deduplicating before the join avoids fan-out."""
    return lookup_join(
        df, first_per_key(candidates_df, key, order_by).drop(order_by), key
    )


def append_features(
    df: DataFrame,
    features_df: DataFrame,
    key: str,
    suffixes: tuple[str, str] | None = None,
) -> DataFrame:
    """Left-join a feature table with one row per key to a DataFrame of entities.

    Overlapping non-key column names raise `ValueError`, unless `suffixes` provides a suffix for each side.
    """
    overlapping_cols = [
        name for name in features_df.columns if name != key and name in df.columns
    ]
    if overlapping_cols and suffixes is None:
        raise ValueError(
            f"columns {overlapping_cols} are already in the table; pass suffixes to keep both"
        )
    if overlapping_cols:
        df = df.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        )
        features_df = features_df.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        )
        return append_features(df, features_df, key)
    feature_cols = [name for name in features_df.columns if name != key]
    return df.join(features_df, key, "left").select(
        *map(column, df.columns + feature_cols)
    )


def zip_columns(
    left: DataFrame,
    left_order: Sequence[str],
    right: DataFrame,
    right_order: Sequence[str],
    how: Literal["full", "left"] = "full",
) -> DataFrame:
    """Join two DataFrames by row index, padding the shorter one with nulls.

    Returns `pos` and the two rows as the structs `left` and `right`, so column names cannot collide.
    """
    sides = {"left": (left, left_order), "right": (right, right_order)}

    def index_side(side: str) -> DataFrame:
        df, order_by = sides[side]
        row = F.struct(*map(column, df.columns)).alias(side)
        return add_row_index(df, order_by, "_pos").select(
            F.col("_pos").alias("pos"), row
        )

    indexed_left, indexed_right = map_concurrently(left.sparkSession, index_side, sides)
    return indexed_left.join(indexed_right, "pos", how)
