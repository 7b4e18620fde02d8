"""Round-trip tests for ARC-to-WARC conversion. All captures are synthetic, and any corruption is intentional."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.arc import read_arc
from cohortkit.llm.archive_files import read_archive_files
from cohortkit.llm.warc import (
    convert_arc_files,
    name_based_uuid,
    read_warc,
    resolve_revisits,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows, disable_broadcast_joins

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = b"\x00\xff\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n"


def record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19970102030405",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 0a1b - 77 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def version_block(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Somewhere\nfield names\n".encode(),
        kind="text/plain",
    )


def make_files_df(
    spark, contents: list[bytes | None], paths: list[str | None] | None = None
):
    paths = paths or [f"{i}.arc" for i in range(len(contents))]
    df = documents(spark, list(zip(paths, contents)), "path string, bytes binary")
    return df.withColumn("content", F.col("bytes"))


def convert_and_read_warc(spark, files_df, tmp_path, **options):
    corrupt_df = convert_arc_files(files_df, str(tmp_path / "warc"), **options)
    return read_warc(read_archive_files(spark, str(tmp_path / "warc"))), corrupt_df


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_read_arc_parses_v1_and_v2_records_by_declared_length(spark):
    record_with_spaces = record(
        1,
        "http://a.example/a b",
        HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        kind="text/html; charset=x",
    )
    arc_records = [
        version_block(1),
        record_with_spaces,
        version_block(2),
        record(2, "dns:b.example", b""),
    ]
    for content in (b"".join(arc_records), b"".join(map(gzip.compress, arc_records))):
        rows = read_arc(make_files_df(spark, [content])).collect()
        assert [row.version for row in rows] == [1, 1, 2, 2] and not any(
            row.problem for row in rows
        )
        assert rows[1][1:5] == (
            len(arc_records[0]),
            1,
            "http://a.example/a b",
            "192.0.2.1",
        )
        assert (rows[1].archive_date, rows[1].content_type) == (
            "19970102030405",
            "text/html; charset=x",
        )
        assert (rows[1].http_headers, rows[1].payload, rows[1].status) == (
            HTTP_HEADERS,
            ADVERSARIAL_PAYLOAD,
            None,
        )
        assert (
            rows[3].status,
            rows[3].checksum,
            rows[3].location,
            rows[3].payload,
        ) == ("200", "0a1b", None, b"")


def test_conversion_sets_record_types_dates_digests_and_revisit_references(
    spark, tmp_path
):
    arc_v1 = version_block(1) + record(
        1, "http://late.example/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, "20050101000000"
    )
    arc_v1 += record(
        1, "ftp://a.example/a b", ADVERSARIAL_PAYLOAD, "19961301000000", "no-type"
    )
    arc_v2 = version_block(2) + record(
        2, "http://early.example/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, "199612312359"
    )
    with disable_broadcast_joins(spark):
        warc_df, corrupt_df = convert_and_read_warc(
            spark, make_files_df(spark, [arc_v1, gzip.compress(arc_v2)]), tmp_path
        )
        by_uri = {
            row.target_uri: row
            for row in resolve_revisits(warc_df, "payload").collect()
        }
    early, late, ftp = map(
        by_uri.get,
        ("http://early.example/", "http://late.example/", "ftp://a.example/a%20b"),
    )
    assert (early.record_type, early.date, early.payload) == (
        "response",
        "1996-12-31T23:59:00Z",
        ADVERSARIAL_PAYLOAD,
    )
    assert (early.payload_digest, early.block_digest, early.ip) == (
        digest(ADVERSARIAL_PAYLOAD),
        digest(HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        "192.0.2.1",
    )
    assert (
        late.record_type,
        late.http_headers,
        late.payload,
        late.original.payload,
    ) == ("revisit", HTTP_HEADERS, b"", ADVERSARIAL_PAYLOAD)
    assert (late.refers_to, late.refers_to_date, late.payload_digest) == (
        early.record_id,
        early.date,
        digest(ADVERSARIAL_PAYLOAD),
    )
    assert (ftp.record_type, ftp.date, ftp.payload) == (
        "resource",
        "1970-01-01T00:00:00Z",
        ADVERSARIAL_PAYLOAD,
    )
    assert by_uri[None].record_type == "warcinfo" and corrupt_df.isEmpty()


def test_writes_one_gzip_member_per_record_including_large_records(spark, tmp_path):
    large_payload = b"0123456789abcdef" * (1 << 20)
    captures = [
        record(1, f"http://{n}.example/", HTTP_HEADERS + payload)
        for n, payload in enumerate([large_payload, b"", b""])
    ]
    files_df = make_files_df(spark, [version_block(1) + b"".join(captures)])
    warc_df, _ = convert_and_read_warc(spark, files_df, tmp_path, min_revisit_bytes=1)
    sizes_df = warc_df.filter("record_type = 'response'").select(F.length("payload"))
    assert collect_sorted_rows(sizes_df) == [(0,), (0,), (len(large_payload),)]

    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 4


def test_reports_corrupt_records_and_keeps_valid_records(spark, tmp_path):
    valid_records = [
        record(1, f"http://{n}.example/", HTTP_HEADERS + bytes([n])) for n in range(3)
    ]
    truncated_record = (
        b"http://bad.example/ 192.0.2.1 19970102030405 text/html 999999999999\nshort\n"
    )
    contents = [
        version_block(1)
        + truncated_record
        + valid_records[0]
        + b"junk\nmore junk\n"
        + valid_records[1],
        gzip.compress(version_block(1) + valid_records[2])
        + gzip.compress(valid_records[0])[:20],
        valid_records[0],
        b"",
        None,
    ]
    warc_df, corrupt_df = convert_and_read_warc(
        spark, make_files_df(spark, contents), tmp_path
    )
    uris_df = warc_df.filter("record_type = 'response'").select("target_uri")
    assert collect_sorted_rows(uris_df) == [(f"http://{n}.example/",) for n in range(3)]
    assert collect_sorted_rows(corrupt_df.select("path")) == [
        ("0.arc",),
        ("0.arc",),
        ("1.arc",),
        ("2.arc",),
    ]


def test_converts_duplicate_captures_and_files_with_null_paths(spark, tmp_path):
    content = version_block(1) + 2 * record(1, "http://a.example/", HTTP_HEADERS)
    warc_df, _ = convert_and_read_warc(
        spark, make_files_df(spark, [content, content], [None, "a.arc"]), tmp_path
    )
    assert collect_sorted_rows(warc_df.groupBy("record_type").count()) == [
        ("response", 1),
        ("revisit", 3),
        ("warcinfo", 2),
    ]
    assert warc_df.select("record_id").distinct().count() == 6


def test_empty_input_yields_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert (
        convert_and_read_warc(spark, make_files_df(spark, []), tmp_path)[0].collect()
        == []
    )
    with pytest.raises(FileExistsError):
        convert_and_read_warc(spark, make_files_df(spark, []), tmp_path)


def test_read_warc_validates_digests_and_unfolds_headers(spark):
    def make_warc(block: bytes, length: str = "2") -> bytes:
        header = (
            f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: {digest(b'ok')}"
        )
        return (
            f"{header}\r\nContent-Length: {length}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    rows = read_warc(
        make_files_df(
            spark, [make_warc(b"no") + make_warc(b"ok", "x") + make_warc(b"ok")]
        )
    ).collect()
    assert [(row.record_type, row.payload, bool(row.problem)) for row in rows] == [
        ("resource", None, True),
        ("resource", None, True),
        ("resource", b"ok", False),
    ]


def test_name_based_uuid_matches_uuid5(spark):
    rows = spark.range(40).select(name_based_uuid(F.col("id").cast("string"))).collect()
    assert [row[0] for row in rows] == [
        str(uuid.uuid5(uuid.NAMESPACE_URL, str(n))) for n in range(40)
    ]
