"""Tests for projection, row indexing, sampling, sketch and lookup operators on small DataFrames."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit import open_dataset
from cohortkit.features import apps
from cohortkit.functions.arithmetic import is_set
from cohortkit.operators import columns, sketches
from cohortkit.operators.aggregates import count_by_key, first_per_key
from cohortkit.operators.columns import create_small_dataframe
from cohortkit.operators.ordering import add_row_index, sorted_vocabulary
from cohortkit.operators.sampling import sample_rows
from cohortkit.operators.windows import window_count, window_count_masked
from cohortkit.plans import basics
from tests.support import get_physical_plan, collect_sorted_rows, with_many_partitions


@pytest.fixture
def people(spark):
    rows = [
        ("007", 1, 1.5, None),
        ("7", None, float("nan"), ""),
        (None, 3, None, "NaN"),
    ]
    return create_small_dataframe(
        spark, rows, "id string, `a.b` int, weight double, note string"
    )


def test_empty_selection_keeps_all_columns(people):
    assert columns.select_columns(people, []).columns == people.columns
    assert columns.select_columns(people, ["note", "a.b"]).columns == ["note", "a.b"]


@pytest.mark.parametrize("operator", [columns.select_columns, columns.drop_columns])
def test_unknown_column_raises(people, operator):
    with pytest.raises(ValueError, match="nite"):
        operator(people, ["nite"])


def test_lookup_does_not_cast_string_key_to_number(people):
    assert [row.id for row in columns.lookup_by_key(people, "id", 7).collect()] == ["7"]
    assert columns.lookup_by_key(people, "id", None).isEmpty()


def test_fill_null_replaces_null_and_nan_but_not_placeholder_strings(people):
    filled_df = columns.fill_null_all(people)
    assert collect_sorted_rows(filled_df) == [
        ("-1", 3, -1.0, "NaN"),
        ("007", 1, 1.5, "-1"),
        ("7", -1, -1.0, ""),
    ]
    assert collect_sorted_rows(
        columns.fill_null_column(people, "a.b").select("id", "`a.b`")
    ) == [(None, 3), ("007", 1), ("7", 0)]


def test_filters_and_projections_are_pushed_down(spark, awkward_folder):
    plan = get_physical_plan(basics.lookup_by_key(spark, awkward_folder))
    assert "EqualTo(event_id,16)" in plan and "EqualTo(device_id,007)" in plan
    plan = get_physical_plan(basics.select_columns(spark, awkward_folder))
    assert "ReadSchema: struct<event_id:bigint,device_id:string>" in plan


def test_first_per_key_is_idempotent(spark):
    df = create_small_dataframe(
        spark,
        [("a", 2, "late"), ("a", 1, None), ("b", 3, "only")],
        "key string, ord int, v string",
    )
    deduped_df = first_per_key(df, "key", "ord")
    assert (
        collect_sorted_rows(deduped_df)
        == collect_sorted_rows(first_per_key(deduped_df, "key", "ord"))
        == [("a", 1, None), ("b", 3, "only")]
    )


def test_window_count_matches_grouped_count_without_window_operator(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1), ("a", None), ("a", 2), ("b", None), (None, 5)],
        "key string, value int",
    )
    windowed_df = window_count(df, "key", "value", "n")
    assert "Window" not in get_physical_plan(windowed_df)
    grouped_df = count_by_key(df, "key", "value")
    assert collect_sorted_rows(windowed_df.select("key", "n").distinct()) == [
        (None, None),
        *collect_sorted_rows(grouped_df),
    ]


def test_masked_window_counts_match_optimized_app_entry_counts(spark, awkward_folder):
    dataset = open_dataset(spark, awkward_folder)
    masks = {name: is_set(flag) for name, flag in apps.FLAGGED_COUNTS.items()}
    optimized_df = apps.entries_with_event_counts(dataset)
    generic_df = window_count_masked(
        apps.join_app_events_with_labels(dataset), "event_id", "app_id", masks
    )
    assert collect_sorted_rows(
        generic_df.select(optimized_df.columns)
    ) == collect_sorted_rows(optimized_df)


def test_row_index_is_consecutive_across_partitions(spark):
    with with_many_partitions(spark):
        indexed_df = add_row_index(spark.range(5_000, numPartitions=7), [F.desc("id")])
    assert len(indexed_df.inputFiles()) == 8
    assert "Window" not in get_physical_plan(indexed_df)
    assert collect_sorted_rows(indexed_df) == [
        (value, 4_999 - value) for value in range(5_000)
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=3), max_size=30))
def test_vocabularies_sort_by_code_point(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "word string")
    with with_many_partitions(spark):
        vocabulary_df = sorted_vocabulary(df, "word")
    assert collect_sorted_rows(vocabulary_df) == [
        (word, code) for code, word in enumerate(sorted(set(values) - {None}))
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3_000)
    sample = collect_sorted_rows(sample_rows(df, 50, seed=1))
    assert [rank for rank, _ in sample] == list(range(1, 51))
    assert len({value for _, value in sample}) == 50
    assert sample == collect_sorted_rows(
        sample_rows(df.repartition(5).sortWithinPartitions(F.desc("id")), 50, seed=1)
    )
    assert sample != collect_sorted_rows(sample_rows(df, 50, seed=2))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") >= 10_000, F.col("id")).alias("value")
    )
    values = [value for _, value in collect_sorted_rows(sample_rows(df, 3_000))]
    assert values.count(None) == pytest.approx(1_000, abs=100)
    assert sum(
        value is not None and value >= 20_000 for value in values
    ) == pytest.approx(1_000, abs=100)


@pytest.mark.parametrize("values", [[], [1, 1, None, 2]])
def test_sample_larger_than_input_returns_all_rows(spark, values):
    sample_df = sample_rows(
        create_small_dataframe(spark, [(value,) for value in values], "value int"), 50
    )
    assert Counter(row.value for row in sample_df.collect()) == Counter(values)


def test_frequent_values_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark,
):
    id_col = F.col("id")
    key = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .when(id_col % 4 == 2, -3)
        .otherwise(id_col)
    )
    keys_df = spark.range(400_000, numPartitions=9).select(key.alias("key"))
    with_nulls_df = keys_df.union(spark.range(300_000).select(F.lit(None)))
    approx_counts = {
        row.value: row.approx_rows
        for row in sketches.frequent_values(with_nulls_df, "key", 0.01).collect()
    }
    assert approx_counts == {
        -1: pytest.approx(4_000, abs=800),
        -3: pytest.approx(100_000, abs=800),
    }


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).withColumn("text", F.when(F.col("id") == 0, ""))
    counts = collect_sorted_rows(sketches.approx_distinct_counts(df, ["id", "text"]))
    counts_with_duplicates = collect_sorted_rows(
        sketches.approx_distinct_counts(df.union(df).repartition(3), ["id", "text"])
    )
    assert counts == [("id", 200_000, pytest.approx(200_000, rel=0.05)), ("text", 1, 1)]
    assert [row[2] for row in counts_with_duplicates] == [row[2] for row in counts]
