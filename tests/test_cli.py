"""Tests for the query and stored table CLI commands. The job command is covered in test_jobs.py."""

import pytest

from cohortkit import cli, open_dataset
from cohortkit.features.stores import PhoneStore
from cohortkit.plans.basics import DEDUP_FIRST_SQL
from cohortkit.streaming import ingest, scoring, upserts
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert (
        "dedup_first                   Each device's first whole phone row"
        in capsys.readouterr().out
    )


def test_query_command_writes_parquet(spark, awkward_folder, tmp_path):
    cli.main(
        [
            "query",
            "dedup_first",
            "--input",
            awkward_folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(awkward_folder, DEDUP_FIRST_SQL),
    )


@pytest.mark.parametrize(
    ("name", "tables", "read", "n_rows"),
    [
        ("event-log", ["device_events"], ingest.read_event_log, 10),
        (
            "event-counts",
            ["device_events"],
            lambda *args: upserts.device_event_counts_table(*args).read(),
            8,
        ),
        (
            "first-phones",
            ["device_brands"],
            lambda *args: upserts.first_phones_table(*args).read(),
            14,
        ),
        (
            "app-counts",
            ["app_events"],
            lambda *args: upserts.event_app_counts_table(*args).read(),
            9,
        ),
        (
            "event-pairs",
            ["device_events", "app_events"],
            lambda *args: upserts.event_pairs_table(*args).read(),
            11,
        ),
        ("scores", ["test_devices"], scoring.read_scores, 6 * 4),
    ],
)
def test_stream_command_processes_backlog_and_is_idempotent_on_restart(
    spark, awkward_folder, tmp_path, name, tables, read, n_rows
):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "out")
    for table in tables:
        open_dataset(spark, awkward_folder)[table].write.parquet(
            f"{inbox}/{table}/monday"
        )
    for _ in range(2):
        cli.main(
            [
                "stream",
                name,
                "--input",
                awkward_folder,
                "--inbox",
                inbox,
                "--output",
                output,
            ]
        )
        assert read(spark, output).count() == n_rows


def test_merge_phones_command_merges_csv_files(spark, awkward_folder, tmp_path):
    file = tmp_path / "phones.csv"
    output = str(tmp_path / "store")
    file.write_text("phone_brand,device_id\nignored,2\nNew,newcomer\n")
    cli.main(
        [
            "merge-phones",
            "--input",
            awkward_folder,
            "--output",
            output,
            "--files",
            str(file),
            "--delivery",
            "may",
        ]
    )
    merged_df = (
        PhoneStore(spark, output).table.read().filter("device_id IN ('2', 'newcomer')")
    )
    assert collect_sorted_rows(merged_df) == [
        ("2", "a", "bc", "table"),
        ("newcomer", "New", None, "feed"),
    ]
