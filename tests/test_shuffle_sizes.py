"""Check that app event queries limit shuffle volume and partition size while matching their reference SQL."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit import open_dataset
from cohortkit.features.sparse import build_device_indicators
from cohortkit.ml.indicators import IndicatorClassifier
from cohortkit.operators import skew
from cohortkit.plans import app_usage, device_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    session_settings,
    disable_broadcast_joins,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    with disable_broadcast_joins(spark):
        yield


def get_hash_shuffles(df) -> list[tuple[set[str], int]]:
    """Return the input columns and partition count of each hash shuffle in the physical plan."""
    matches = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning.*, (\d+)\), ",
        get_physical_plan(df),
    )
    return [
        (set(re.findall(r"(\w+)#", columns)), int(n_partitions))
        for columns, n_partitions in matches
    ]


def test_device_label_bag_avoids_shuffling_event_label_pairs(
    spark, any_folder, as_if_large
):
    bag_df = app_usage.device_label_bag(spark, any_folder)
    assert [
        {"event_id", "label_id"} <= columns for columns, _ in get_hash_shuffles(bag_df)
    ].count(True) == 0
    assert [
        {"device_id", "label_id"} <= columns for columns, _ in get_hash_shuffles(bag_df)
    ].count(True) == 1
    assert_same_rows(bag_df, run_sql(any_folder, app_usage.DEVICE_LABEL_BAG_SQL))


def test_device_join_does_not_shuffle_materialized_indicators(
    spark, tiny_folder, as_if_large
):
    dataset = open_dataset(spark, tiny_folder)
    tables_before = spark.catalog.listTables()
    indicators_df = build_device_indicators(dataset, dataset.train_devices, ["app"])
    joined_df = indicators_df.join(dataset.train_devices, "device_id").select(
        "device_id", "item"
    )
    assert [columns for columns, _ in get_hash_shuffles(joined_df)] == [{"device_id"}]
    assert spark.catalog.listTables() == tables_before
    reference_sql = """SELECT DISTINCT device_id, app_id::VARCHAR AS item FROM train_devices
        JOIN device_events USING (device_id) JOIN app_events USING (event_id) WHERE app_id IS NOT NULL"""
    assert_same_rows(joined_df, run_sql(tiny_folder, reference_sql))


def test_broadcasting_only_common_indicators_preserves_results(
    spark, as_if_large, monkeypatch
):
    devices_df = spark.range(120).selectExpr(
        "string(id) AS device_id", "id AS row_ord", "string(id % 3) AS label"
    )
    item_col = F.explode(
        F.expr("array(row_ord % 2, 10 + row_ord % 25, 100 + row_ord)").cast(
            "array<string>"
        )
    )
    indicators_df = devices_df.select(
        "device_id", F.lit("app").alias("family"), item_col.alias("item")
    )
    classifier = IndicatorClassifier(indicators=indicators_df, families=["app"])
    train_df = devices_df.filter("row_ord < 80")
    baseline_model = classifier.fit(train_df)["evidence"]
    monkeypatch.setattr("cohortkit.ml.indicators.COMMON_INDICATORS", 2)
    split_model = classifier.fit(train_df)["evidence"]
    assert sorted(row.key for row in split_model.common.collect()) == ["app=0", "app=1"]
    assert "BroadcastHashJoin" in get_physical_plan(split_model.transform(devices_df))
    assert_same_rows(
        split_model.transform(devices_df), baseline_model.transform(devices_df)
    )
    assert_same_rows(
        split_model.summed(train_df, leave_out_own=True),
        baseline_model.summed(train_df, leave_out_own=True),
    )


def test_device_app_matrix_partition_count_scales_with_app_events(
    spark, tiny_folder, as_if_large
):
    matrix_df = app_usage.device_app_matrix(spark, tiny_folder)
    files_per_dir = Counter(Path(file).parent for file in matrix_df.inputFiles())
    assert (
        max(files_per_dir.values())
        >= open_dataset(spark, tiny_folder).app_events.count() / skew.ROWS_PER_TASK
        > 8
    )
    assert_same_rows(matrix_df, run_sql(tiny_folder, app_usage.DEVICE_APP_MATRIX_SQL))


@pytest.mark.parametrize("broadcast_limit", ["-1", "12k"])
def test_denormalize_does_not_shuffle_wide_rows(
    spark, tiny_folder, as_if_large, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        denormalized_df = device_tables.denormalize(spark, tiny_folder)
        assert {
            len({"longitude", "is_active"} & columns)
            for columns, _ in get_hash_shuffles(denormalized_df)
        } - {0} == {1}
        assert_same_rows(
            denormalized_df, run_sql(tiny_folder, device_tables.DENORMALIZE_SQL)
        )


def test_label_bag_partition_count_scales_with_app_events(
    spark, tiny_folder, as_if_large
):
    bag_df = app_usage.label_bag(spark, tiny_folder)
    [n_partitions] = [
        n_partitions
        for columns, n_partitions in get_hash_shuffles(bag_df)
        if {"event_id", "label_id"} <= columns
    ]
    assert (
        n_partitions
        >= open_dataset(spark, tiny_folder).app_events.count() / skew.ROWS_PER_TASK
        > 8
    )
    assert_same_rows(bag_df, run_sql(tiny_folder, app_usage.LABEL_BAG_SQL))
