"""Tests that stored tables and streams recover from failures without losing or duplicating data."""

import functools
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit import open_dataset
from cohortkit.features.stores import ActivityStore, PhoneStore
from cohortkit.jobs.rescoring import ScoreStore
from cohortkit.operators.columns import create_small_dataframe
from cohortkit.plans.incremental import FEATURE_TABLE_UPSERT_SQL, feature_table_upsert
from cohortkit.runtime.files import HadoopFileSystem
from cohortkit.sources.keyed_table import KeyedTable, keep_latest, keep_stored
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.streaming import ingest, upserts
from cohortkit.streaming.replay import read_parquet_stream
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

EARLY = datetime(2020, 1, 1, 23, 59)
LATE = datetime(2024, 3, 7)


class Stop(Exception):
    """Raised to simulate an application crash."""


def inject_commit_failure(patch, after_writing: bool) -> None:
    original_publish = HadoopFileSystem.publish_json

    def publish_with_commit_failure(fs, path, content):
        if "commits" not in Path(path).parts or after_writing:
            original_publish(fs, path, content)
        if "commits" in Path(path).parts:
            raise Stop

    patch.setattr(HadoopFileSystem, "publish_json", publish_with_commit_failure)


@pytest.fixture
def open_sums(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating an application restart."""
    return functools.partial(
        KeyedTable, spark, str(tmp_path / "sums"), "key bigint, n bigint", {"n": F.sum}
    )


@pytest.fixture
def batch(spark):
    return lambda *keys: create_small_dataframe(
        spark, [(key, 1) for key in keys], "key bigint, n int"
    )


def test_merge_skips_replayed_batches(open_sums, batch):
    assert open_sums().read().isEmpty()
    assert open_sums().merge("first", batch(1, 1, 2))
    assert open_sums().merge("empty", batch())
    assert open_sums().merge("last", batch(2, 3))
    assert not open_sums().merge("first", batch(1, 1, 2))
    assert not open_sums().merge("last", batch(2, 3))
    assert collect_sorted_rows(open_sums().read()) == [(1, 2), (2, 2), (3, 1)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_merge_recovers_from_crash_before_or_after_commit(
    open_sums, batch, monkeypatch, after_writing
):
    open_sums().merge("first", batch(1, 2))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_commit_failure(patch, after_writing)
        open_sums().merge("second", batch(2, 3))
    assert open_sums().read().count() == (3 if after_writing else 2)
    open_sums().merge("second", batch(2, 3))
    assert collect_sorted_rows(open_sums().read()) == [(1, 1), (2, 2), (3, 1)]


def test_merge_writes_only_keys_in_batch(spark, open_sums, batch):
    table = open_sums()
    table.merge("history", batch(*range(1_000)))
    snapshot_df = table.read()
    table.merge("recent", batch(*range(950, 1_000), *range(950, 1_000)))
    assert (
        spark.read.parquet(
            *set(table.read().inputFiles()) - set(snapshot_df.inputFiles())
        ).count()
        == 50
    )
    assert [df.agg(F.sum("n")).first()[0] for df in (snapshot_df, table.read())] == [
        1_000,
        1_100,
    ]
    assert collect_sorted_rows(table.read(needed_by=batch(1, 999))) == [
        (1, 1),
        (999, 3),
    ]


def test_small_parts_are_compacted_without_rewriting_large_part(open_sums, batch):
    table = open_sums(max_parts=3)
    table.merge("history", batch(*range(100)))
    history_files = set(table.read().inputFiles())
    for key in range(3):
        table.merge(f"key {key}", batch(key))
    assert (
        history_files < set(table.read().inputFiles())
        and len(table.superseded_folders()) == 3
    )

    table.compact()
    assert len(table.superseded_folders()) == 5 and "Exchange" not in get_physical_plan(
        table.read()
    )
    assert not table.merge("key 2", batch(2)) and not table.merge("history", batch(0))
    assert collect_sorted_rows(open_sums().read()) == [
        (key, 2 if key < 3 else 1) for key in range(100)
    ]


def test_compaction_preserves_first_and_latest_values(spark, tmp_path):
    merge_rules = {"first": keep_stored, "latest": keep_latest}
    table = KeyedTable(
        spark, str(tmp_path), "key int, first int, latest int", merge_rules, max_parts=2
    )
    for value in (None, 5, 9, 7):
        table.merge(
            f"value {value}",
            create_small_dataframe(spark, [(1, value, value)], table.schema.toDDL()),
        )
    assert collect_sorted_rows(table.read()) == [(1, None, 7)]


def test_activity_upsert_recovers_from_crash_and_is_idempotent(
    spark, awkward_folder, tmp_path, monkeypatch
):
    for after_writing in (True, False):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            inject_commit_failure(patch, after_writing)
            feature_table_upsert(spark, awkward_folder, str(tmp_path))
    store = ActivityStore(spark, str(tmp_path))
    expected = run_sql(awkward_folder, FEATURE_TABLE_UPSERT_SQL)
    assert store.table.has_merged("1 of 3") and not store.table.has_merged("2 of 3")
    for _ in range(2):
        assert_same_rows(
            feature_table_upsert(spark, awkward_folder, str(tmp_path)), expected
        )


def test_stream_restart_with_new_checkpoint_skips_no_batches(
    spark, open_sums, batch, tmp_path, monkeypatch
):
    for run_name in ("first", "second"):
        monkeypatch.setattr(
            upserts, "progress_folder", lambda _: str(tmp_path / run_name / "progress")
        )
        batch(*range(10)).write.parquet(inbox := str(tmp_path / run_name / "inbox"))
        writer = upserts.merge_stream(
            read_parquet_stream(spark, inbox, batch().schema), open_sums()
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(open_sums().read()) == [(key, 2) for key in range(10)]


def create_csv_lines_df(spark, **feeds: list[str]):
    rows = [
        (feed, f"{feed}.csv", line)
        for feed, feed_lines in feeds.items()
        for line in feed_lines
    ]
    return create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["csv_lines"].toDDL()
    )


def test_apply_delivery_rescores_only_new_and_changed_devices(
    spark, awkward_folder, tmp_path, monkeypatch
):
    store = ScoreStore(spark, str(tmp_path))
    assert store.start_from(open_dataset(spark, awkward_folder))
    scores_before = {row[:2]: row.probability for row in store.read().collect()}
    # Synthetic data with deliberately malformed lines. Device "twin" has the same phone as device 13.
    monday_df = create_csv_lines_df(
        spark,
        brands=[
            "device_id,phone_brand,device_model",
            "twin,ab,c",
            "2,other,phone",
            "no phone,unseen,unseen",
            ",a,b",
        ],
        events=[
            "device_id,event_id,event_ts",
            "2,900,soon",
            "5,0900,",
            "5,16,",
            "5,1e3,",
            ",901,",
            "later,902,",
        ],
    )
    original_merge = KeyedTable.merge
    for failing_table_suffix in ("counts", "scores"):

        def merge_or_fail(table, *args):
            if table.folder.endswith(failing_table_suffix):
                raise Stop
            return original_merge(table, *args)

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(KeyedTable, "merge", merge_or_fail)
            store.apply_delivery("monday", monday_df)
    assert store.apply_delivery("monday", monday_df) and not store.apply_delivery(
        "monday", monday_df
    )

    def get_rescored_devices() -> list[tuple]:
        return collect_sorted_rows(
            store.read()
            .filter("status != 'same'")
            .select("device_id", "status", "counts")
            .distinct()
        )

    scores_after = {row[:2]: row.probability for row in store.read().collect()}
    assert get_rescored_devices() == [("2", "changed", 2), ("twin", "new", -1)]
    assert {
        key[0] for key, value in scores_after.items() if value != scores_before.get(key)
    } == {"2", "twin"}
    assert scores_after["twin", "f_to_26"] == scores_before["13", "f_to_26"]
    assert collect_sorted_rows(
        spark.read.parquet(store.events.quarantine_folder("monday")).select("row_ord")
    ) == [(9,), (10,)]

    tuesday_df = create_csv_lines_df(
        spark, brands=["device_id", "later"], events=["event_id,device_id", "900,2"]
    )
    assert store.apply_delivery("tuesday", tuesday_df) and get_rescored_devices() == [
        ("later", "new", 1)
    ]


def test_phone_delivery_merge_can_be_retried_after_crash(
    spark, awkward_folder, tmp_path, monkeypatch
):
    dataset = open_dataset(spark, awkward_folder)
    store = PhoneStore(spark, str(tmp_path))
    lines_df = dataset.csv_lines.filter("feed = 'brands'")
    store.start_from(dataset.device_brands)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_commit_failure(patch, after_writing=False)
        store.merge_delivery("monday", lines_df)
    assert store.merge_delivery("monday", lines_df) and not store.merge_delivery(
        "monday", lines_df
    )
    merged_rows = collect_sorted_rows(store.table.read())
    assert {("2", "a", "bc", "table"), ("fresh", None, "first", "feed")} <= set(
        merged_rows
    )
    quarantine_df = spark.read.parquet(store.quarantine_folder("monday"))
    assert (
        collect_sorted_rows(quarantine_df.select("reason"))
        == [("device_id is missing",)] * 2
    )
    store.merge_delivery("monday under another name", lines_df)
    assert collect_sorted_rows(store.table.read()) == merged_rows


def test_stream_crash_after_merge_does_not_double_count(
    spark, open_sums, batch, tmp_path, monkeypatch
):
    inbox = str(tmp_path / "inbox")

    def process_available_data():
        writer = upserts.merge_stream(
            read_parquet_stream(spark, inbox, batch().schema), open_sums()
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    batch(1, 2).write.parquet(f"{inbox}/first")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        inject_commit_failure(patch, after_writing=True)
        process_available_data()
    batch(2).write.parquet(f"{inbox}/second")
    process_available_data()
    assert collect_sorted_rows(open_sums().read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    "order", [("device_events", "app_events"), ("app_events", "device_events")]
)
def test_events_and_apps_are_joined_regardless_of_arrival_order(
    spark, awkward_folder, tmp_path, order
):
    dataset = open_dataset(spark, awkward_folder)
    table = upserts.event_pairs_table(spark, str(tmp_path / "pairs"))
    for name in order:
        (tmp_path / name).mkdir()
    for source_name in order:
        dataset[source_name].filter("event_id = 16").write.parquet(
            str(tmp_path / source_name / "delivery")
        )
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
            for name in ("device_events", "app_events")
        ]
        upserts.pair_events_with_apps(*streams, table).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert collect_sorted_rows(upserts.device_app_totals(table.read())) == [
        ("007", 4, 2, 2)
    ]


def events(spark, *rows: tuple):
    return spark.createDataFrame(
        [(event_id, "d", ts, None, None) for event_id, ts in rows],
        SCHEMAS["device_events"],
    )


def read_stored_events(spark, folder: Path) -> list[tuple]:
    return collect_sorted_rows(
        ingest.read_event_log(spark, str(folder)).select("event_id", "event_day")
    )


def test_events_are_deduplicated_and_partitioned_by_day(spark, tmp_path):
    ingest.append_new_events(
        events(spark, (1, EARLY), (1, EARLY), (2, None)), str(tmp_path)
    )
    ingest.append_new_events(
        events(spark, (3, LATE), (1, EARLY), (2, None), (4, None)), str(tmp_path)
    )
    assert read_stored_events(spark, tmp_path) == [
        (1, EARLY.date()),
        (2, None),
        (3, LATE.date()),
        (4, None),
    ]
    assert (tmp_path / "event_day=2020-01-01").is_dir()


def test_retry_completes_partially_written_event_batch(spark, tmp_path, monkeypatch):
    events_df = events(spark, (1, EARLY), (2, LATE))
    original_move = HadoopFileSystem.move

    def move_then_fail(fs, source, target):
        original_move(fs, source, target)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(HadoopFileSystem, "move", move_then_fail)
        ingest.append_new_events(events_df, str(tmp_path))
    assert read_stored_events(spark, tmp_path) == [(1, EARLY.date())]
    ingest.append_new_events(events_df, str(tmp_path))
    assert read_stored_events(spark, tmp_path) == [(1, EARLY.date()), (2, LATE.date())]
