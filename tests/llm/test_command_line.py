"""Tests that every built-in corpus query runs from the command line."""

import pytest

from cohortkit.llm.__main__ import REPORTS, main
from cohortkit.llm.archive_files import read_archive_files
from cohortkit.llm.queries import read_corpus_table
from cohortkit.llm.warc import read_warc
from tests.llm.test_archives import HTTP_HEADERS, record, version_block
from tests.support import collect_sorted_rows

TABLE_OF_KEY = {
    "doc_id": "documents",
    "vec_id": "embeddings",
    "conv_id": "conversations",
}


@pytest.mark.parametrize("name", [query.__name__ for query in REPORTS])
def test_report_covers_every_input_key(spark, tiny_folder, tmp_path, name):
    main([name, "--input", tiny_folder, "--output", str(tmp_path / "out")])
    report_df = spark.read.parquet(str(tmp_path / "out"))
    key = report_df.columns[0]
    input_df = read_corpus_table(spark, tiny_folder, TABLE_OF_KEY[key])
    assert set(collect_sorted_rows(report_df.select(key))) == set(
        collect_sorted_rows(input_df.select(key))
    )


def test_converts_arc_directory_to_warc(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.arc").write_bytes(
        version_block(1) + record(1, "http://a.example/", HTTP_HEADERS) + b"damage"
    )
    main(
        [
            "convert_arc",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    records_df = read_warc(read_archive_files(spark, str(tmp_path / "out")))
    assert collect_sorted_rows(records_df.select("record_type")) == [
        ("response",),
        ("warcinfo",),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "_damaged")).count() == 1
