"""Tests for CSV I/O, dataset loading, feed ingestion and submissions."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import ByteType, StringType

from cohortkit import load_dataset, open_dataset
from cohortkit.operators.columns import create_small_dataframe
from cohortkit.plans.csv_exchange import csv_scan_inferred, csv_scan_typed
from cohortkit.sources import deliveries
from cohortkit.sources.csv_files import (
    read_csv,
    read_csv_inferred,
    timestamped_path,
    write_csv,
)
from cohortkit.sources.dataset import write_dataset
from cohortkit.sources.schemas import (
    DEVICE_LISTS,
    FEED_SCHEMAS,
    SCHEMAS,
    SUPPORT_TABLES,
)
from tests.support import collect_sorted_rows, session_settings

# Synthetic strings that CSV writers and readers often mishandle.
EDGE_CASE_STRINGS = [
    " a ",
    "a,b",
    '"',
    '""',
    "a\\",
    '\\",',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "null",
    "\ufeffx",
    "😀",
    "x" * 9_000,
]


def write_files(data_dir: Path, **contents: str) -> str:
    for name, text in contents.items():
        (data_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(data_dir)


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_STRINGS,
        [text for text in EDGE_CASE_STRINGS if not {"\r", "\n"} & set(text)],
    ],
)
def test_single_file_csv_round_trips_edge_case_strings(spark, tmp_path, texts):
    df = create_small_dataframe(
        spark, [*enumerate(texts), (99, None)], "n int, text string"
    ).select("text", "n")
    path = write_csv(df, str(tmp_path / "out"), single_file=True)
    [csv_path] = Path(path).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        written_values = {
            int(row["n"]): row["text"] for row in csv.DictReader(file, strict=True)
        }
    assert written_values == {**dict(enumerate(texts)), 99: ""}
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )


def test_csv_round_trips_timestamps_and_numbers(spark, awkward_folder, tmp_path):
    events_df = open_dataset(spark, awkward_folder).device_events
    reloaded_df = read_csv(
        spark, write_csv(events_df, str(tmp_path / "out")), events_df.schema
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        events_df.replace(float("nan"), None, "latitude").replace("", None)
    )


def test_every_compressed_file_has_a_header(spark, tmp_path):
    path = write_csv(
        spark.range(100, numPartitions=3), str(tmp_path / "out"), compression="gzip"
    )
    assert [
        gzip.decompress(file.read_bytes())[:3] for file in Path(path).glob("*.csv.gz")
    ] == [b"id\n"] * 3


def test_timestamped_export_does_not_overwrite_previous_export(spark, tmp_path):
    now = datetime(2024, 3, 7, 8, 48, 59)
    names = [
        Path(
            write_csv(
                spark.range(1), timestamped_path(spark, str(tmp_path), "out", now)
            )
        ).name
        for _ in range(2)
    ]
    assert names == ["out_2024-03-07_08Hr-48Min", "out_2_2024-03-07_08Hr-48Min"]


def test_columns_are_resolved_by_name(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        test_devices='\ufeffrow_ord,extra,"device_id"\r\n5,x,0012\r\nNaN,y,\r\n',
    )
    assert collect_sorted_rows(open_dataset(spark, data_dir).test_devices) == [
        (None, None),
        ("0012", 5),
    ]


def test_header_mismatch_across_files_raises(spark, tmp_path):
    data_dir = write_files(
        tmp_path, one="app_id,label_id\n1,2\n", two="label_id,app_id\n4,3\n"
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, data_dir, SCHEMAS["app_labels"]).collect()


def test_type_mismatch_raises(spark, tmp_path):
    data_dir = write_files(tmp_path, app_labels="app_id,label_id\n1,2.5\n")
    with pytest.raises(Exception, match="label_id is not a bigint: 2.5"):
        open_dataset(spark, data_dir).app_labels.collect()


def test_error_identifies_missing_file_or_column(spark, tmp_path):
    data_dir = write_files(tmp_path, app_labels="app_id\n1\n")
    spark.range(1).toDF("event_id").write.parquet(f"{data_dir}/app_events.parquet")
    with pytest.raises(FileNotFoundError, match="test_devices"):
        load_dataset(spark, data_dir, ["test_devices"])
    with pytest.raises(ValueError, match="label_id"):
        load_dataset(spark, data_dir, ["app_labels"])
    with pytest.raises(ValueError, match="is_active"):
        load_dataset(spark, data_dir, ["app_events"])


@pytest.mark.parametrize(
    ("names", "absent"),
    [(DEVICE_LISTS, "app_events"), (SUPPORT_TABLES, "test_devices")],
)
def test_loads_subset_of_tables(spark, awkward_folder, tmp_path, names, absent):
    write_dataset(open_dataset(spark, awkward_folder), str(tmp_path), names, "csv")
    dataset = load_dataset(spark, str(tmp_path), names)
    assert [dataset[name].schema for name in names] == [SCHEMAS[name] for name in names]
    with pytest.raises(KeyError, match="not loaded"):
        dataset[absent]


def test_loads_raw_exports_by_source_name_and_adds_row_order(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        gender_age_train="device_id,gender,age,group\n9,F,22,young\n-1,M,50,old\n",
    )
    assert collect_sorted_rows(open_dataset(spark, data_dir).train_devices) == [
        ("-1", "M", 50, "old", 1),
        ("9", "F", 22, "young", 0),
    ]


def test_row_order_is_preserved_across_input_splits(spark, tmp_path):
    ids = [str(7_919 * i % 1_000) for i in range(1_000)]
    data_dir = write_files(tmp_path, ids="\n".join(["device_id", *ids]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = read_csv(spark, data_dir, SCHEMAS["test_devices"], order_column="row_ord")
        assert read_csv_inferred(spark, data_dir).rdd.getNumPartitions() > 10
    assert collect_sorted_rows(df.select("row_ord", "device_id")) == list(
        enumerate(ids)
    )


def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS[:-1], "\n\n", 'x\n"y"\n' * 200, "plain"]
    rows = [(n, str(n), texts[n % len(texts)], texts[n % 7]) for n in range(300)]
    for name, file_rows, line_ending in (
        ("a", rows[:200], "\r\n"),
        ("b", rows[200:], "\n"),
    ):
        with (tmp_path / f"{name}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(file, lineterminator=line_ending)
            writer.writerows(
                [
                    ("device_id", "phone_brand", "device_model"),
                    *(row[1:] for row in file_rows),
                    (),
                ]
            )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert (
            read_csv(
                spark, str(tmp_path), SCHEMAS["device_brands"][1:]
            ).rdd.getNumPartitions()
            > 10
        )
        assert (
            collect_sorted_rows(
                read_csv(
                    spark,
                    str(tmp_path),
                    SCHEMAS["device_brands"],
                    order_column="row_ord",
                )
            )
            == rows
        )


@pytest.mark.parametrize(
    ("ending", "complaint"),
    [
        ({"b": 'device_id\n"open'}, "never closed"),
        ({"b": "other\n1"}, "header"),
        ({"b": "device_id\n1,2"}, "header"),
    ],
)
def test_malformed_csv_raises_when_input_is_split(spark, tmp_path, ending, complaint):
    data_dir = write_files(tmp_path, a="device_id\n" + "1\n" * 200, **ending)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        with pytest.raises(Exception, match=complaint):
            read_csv(spark, data_dir, SCHEMAS["test_devices"][:1]).collect()


def test_read_csv_reads_only_header_eagerly(spark, tmp_path):
    # The second file is not valid gzip, so a full scan would fail.
    (tmp_path / "a.csv").write_text("device_id,row_ord\n" + "x,1\n" * 100)
    (tmp_path / "b.csv.gz").write_text("damaged")
    assert (
        read_csv(spark, str(tmp_path), SCHEMAS["test_devices"]).schema
        == SCHEMAS["test_devices"]
    )


def test_game_flag_is_optional_for_explicit_category_file(spark, tmp_path):
    data_dir = write_files(tmp_path, label_categories="label_id,category\n1,news\n")
    write_files(tmp_path, flagged="game,label_id,category\n1,2,x")
    with pytest.raises(ValueError, match="game"):
        load_dataset(spark, data_dir, ["label_categories"])
    assert collect_sorted_rows(
        open_dataset(spark, data_dir, "label_categories.csv").label_categories
    ) == [(1, "news", None)]
    assert collect_sorted_rows(
        open_dataset(spark, data_dir, "flagged.csv").label_categories
    ) == [(2, "x", 1)]


def test_schema_is_inferred_from_all_values_unless_overridden(spark, tmp_path):
    data_dir = write_files(
        tmp_path, mixed="id,whole,real,text\n007,1,1,1\n8,NaN,2.5,x\n"
    )
    df = read_csv_inferred(
        spark, data_dir, forced={"id": StringType(), "absent": ByteType()}
    )
    assert df.dtypes == [
        ("id", "string"),
        ("whole", "bigint"),
        ("real", "double"),
        ("text", "string"),
    ]
    assert collect_sorted_rows(df) == [("007", 1, 1.0, "1"), ("8", None, 2.5, "x")]


def test_every_feed_line_is_accepted_or_quarantined_with_reason(
    spark, awkward_folder, tmp_path
):
    accepted_df = csv_scan_typed(
        spark, awkward_folder, quarantine=str(tmp_path / "rejects")
    )
    assert collect_sorted_rows(accepted_df.drop("row_ord")) == [
        ("00417", "F", 31, "f_27_35"),
        ("00417", "F", 31, "f_27_35"),
        ("1e5", None, -128, None),
        ('a,"b"', "M", 7, None),
        ("x", None, 20, None),
    ]
    assert dict(
        spark.read.parquet(str(tmp_path / "rejects"))
        .groupBy("reason")
        .count()
        .collect()
    ) == {
        "age is not a tinyint": 7,
        "age is missing": 1,
        "empty line": 1,
        "too few fields": 1,
        "too many fields": 1,
        "broken quoting": 4,
        "broken header": 1,
    }


def test_feed_column_is_inferred_as_bigint_only_if_all_values_fit(
    spark, awkward_folder
):
    inferred_df = (
        csv_scan_inferred(spark, awkward_folder)
        .filter("file_name = 'types.csv'")
        .drop("file_name")
    )
    assert collect_sorted_rows(inferred_df) == [
        ("huge", "double", 2, None, None),
        ("mixed", "double", 2, None, None),
        ("none", "string", 0, None, None),
        ("text", "string", 2, None, None),
        ("whole", "bigint", 2, -(2**63), 2**63 - 1),
    ]


def test_each_feed_file_is_parsed_with_its_own_header(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        one="device_id,phone_brand\n1,a\n",
        two="device_model,device_id\nm,2\n\n",
    )
    scan = deliveries.scan_typed(
        deliveries.read_lines(spark, data_dir, "brands"), FEED_SCHEMAS["brands"]
    )
    assert collect_sorted_rows(scan.accepted) == [
        (1, "1", "a", None),
        (3, "2", None, "m"),
    ]
    assert collect_sorted_rows(scan.rejected.select("row_ord", "reason")) == [
        (4, "empty line")
    ]
