"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit import open_dataset
from cohortkit.features import apps, extracts
from cohortkit.features.devices import join_validated_feature_blocks
from cohortkit.operators import skew
from cohortkit.operators.columns import create_small_dataframe
from cohortkit.operators.joins import (
    append_features,
    fanout_join,
    lookup_join,
    prefilter_by_batch_keys,
    zip_columns,
)
from cohortkit.runtime.workspace import materialize
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    with_many_partitions,
    disable_broadcast_joins,
)

SKEWED_KEYS = st.lists(
    st.sampled_from([None, 0, 0, 0, 1]) | st.integers(0, 40), max_size=40
)


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@settings(max_examples=10, deadline=None, database=None)
@given(SKEWED_KEYS, SKEWED_KEYS, st.sampled_from(["left", "inner"]))
@example([0] * 20 + [1, 2, None, None], [0] * 10 + [1] * 10 + [3, None], "left")
def test_salted_join_matches_unsalted_join(spark, left_keys, right_keys, how):
    left = create_small_dataframe(
        spark,
        [(key, index // 2) for index, key in enumerate(left_keys)],
        "key int, a int",
    )
    right = create_small_dataframe(
        spark,
        [(key, index // 2) for index, key in enumerate(right_keys)],
        "key int, b int",
    )
    with disable_broadcast_joins(spark):
        assert collect_sorted_rows(
            fanout_join(left, right, "key", how)
        ) == collect_sorted_rows(left.join(right, "key", how))


@pytest.mark.parametrize("n_partitions", [1, 32])
@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_reduces_skew_from_duplicate_rows(spark, hot_key, n_partitions):
    df = spark.range(0, 60_000, 1, n_partitions).select(
        F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    )
    df = df.toDF("id")
    lookup_df = spark.range(60_000).withColumn("found", F.col("id") + 1)
    with disable_broadcast_joins(spark), with_many_partitions(spark):
        assert get_max_partition_fraction(df.join(lookup_df, "id", "left")) > 0.4
        assert get_max_partition_fraction(lookup_join(df, lookup_df, "id")) < 0.25


def test_fanout_join_reduces_skew_from_duplicates_in_single_partition(spark):
    left = spark.range(0, 6_000, 1, 1).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    )
    right = spark.range(-40, 6_000).select(
        F.greatest("id", F.lit(0)).alias("id"), F.col("id").alias("payload")
    )
    with disable_broadcast_joins(spark), with_many_partitions(spark):
        assert get_max_partition_fraction(left.join(right, "id", "left")) > 0.9
        assert get_max_partition_fraction(fanout_join(left, right, "id")) < 0.25


def test_salts_are_deterministic_on_task_retry_regardless_of_row_order(spark):
    input_df = spark.range(0, 900, 1, 1).selectExpr(
        "id % 2 AS key", "nullif(id % 5, 0) AS a", "id % 7 / 2 AS b"
    )
    first_run, retry = (
        collect_sorted_rows(skew.salt_hot_keys(df, "key", {0: 8}, "salt"))
        for df in (input_df, materialize(input_df.orderBy("b")))
    )
    assert first_run == retry and {salt for *_, salt in first_run} == set(range(8))


@pytest.mark.parametrize(
    "build",
    [extracts.denormalize, apps.entries_with_event_counts, apps.device_label_bag],
)
def test_largest_table_is_sketched_once_for_all_join_keys(
    spark, tiny_folder, monkeypatch, build
):
    dataset = open_dataset(spark, tiny_folder)
    sketch_calls = []
    original_sketch = skew.frequent_values_of_each

    def record_sketch_call(df, columns, min_share):
        sketch_calls.append((tuple(df.inputFiles()), *sorted(columns)))
        return original_sketch(df, columns, min_share)

    monkeypatch.setattr(skew, "frequent_values_of_each", record_sketch_call)
    with disable_broadcast_joins(spark):
        build(dataset)
    assert len(sketch_calls) == len(set(sketch_calls))
    assert [
        columns for files, *columns in sketch_calls if "app_events" in str(files)
    ] == [["app_id", "event_id"]]


def test_left_fanout_join_reduces_skew_from_right_side_hot_key(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    right = spark.range(60_000).select(
        join_key.alias("id"), F.col("id").alias("payload")
    )
    with disable_broadcast_joins(spark), with_many_partitions(spark):
        joined_df = fanout_join(spark.range(60_000), right, "id")
        assert joined_df.count() == 60_000 + 19_999
        assert get_max_partition_fraction(joined_df) < 0.25


def test_small_materialized_lookup_is_broadcast_without_salting(spark):
    joined_df = lookup_join(spark.range(10**12), materialize(spark.range(100)), "id")
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "salt" not in get_physical_plan(joined_df)


def test_prefilter_applies_only_when_batch_can_be_broadcast(spark):
    large_df = spark.range(10**7)
    assert collect_sorted_rows(
        prefilter_by_batch_keys(large_df, spark.range(2).union(spark.range(1)), "id")
    ) == [(0,), (1,)]
    assert prefilter_by_batch_keys(large_df, large_df, "id") is large_df


def test_append_features_requires_suffixes_for_conflicting_columns(spark):
    df = create_small_dataframe(spark, [(1, "a"), (2, "b")], "n int, id string")
    features_df = create_small_dataframe(spark, [("a", 10)], "id string, n int")
    with pytest.raises(ValueError, match="suffixes"):
        append_features(df, features_df, "id")
    joined_df = append_features(df, features_df, "id", suffixes=("_x", "_y"))
    assert joined_df.columns == ["n_x", "id", "n_y"]
    assert collect_sorted_rows(joined_df) == [(1, "a", 10), (2, "b", None)]


def test_validated_join_logs_shapes_and_rejects_duplicate_devices(spark, caplog):
    devices_df = create_small_dataframe(spark, [("a",), ("b",)], "device_id string")
    features_df = create_small_dataframe(
        spark, [("a", 1), ("a", 2)], "device_id string, n int"
    )
    with caplog.at_level("INFO", "cohortkit"), pytest.raises(
        ValueError, match="2 rows into 3"
    ):
        join_validated_feature_blocks(devices_df, {"counts": features_df})
    assert "2 rows x 1 columns before, 3 rows x 2 columns after" in caplog.text


def test_left_zip_truncates_to_left_row_count(spark):
    zipped_df = zip_columns(
        spark.range(10, 12), ["id"], spark.range(50, 55), ["id"], how="left"
    )
    assert collect_sorted_rows(zipped_df.select("pos", "left.id", "right.id")) == [
        (0, 10, 50),
        (1, 11, 51),
    ]
