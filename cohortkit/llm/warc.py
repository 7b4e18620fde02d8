"""ARC to WARC 1.1 conversion with payload deduplication, and a WARC reader.

ARC has no record identifiers, types or digests. They are derived deterministically from each record, so rerunning
the conversion or retrying a failed task produces the same records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arc import read_arc
from cohortkit.llm.archive_files import (
    parse_files,
    read_exactly,
    split_http_response,
    write_records,
)
from cohortkit.llm.expressions import let
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime.workspace import materialize

# Maps record column names to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_FIELD_TO_COLUMN = {field.lower(): name for name, field in HEADER_FIELDS.items()} | {
    "content-length": "length"
}
_MAX_LINE_BYTES = 1 << 20
# The 1-based position and length of the year, month, day, hour, minute and second in an ARC date.
_DATE_FIELDS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def convert_arc_files(
    files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert ARC files, given as `path` and `content` columns, to `.warc.gz` files in a new directory.

    A version block becomes a `warcinfo` record, an HTTP capture a `response` and anything else a `resource`.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first is kept, and the rest
    become `revisit` records that keep their HTTP headers and refer to it. `precedence` is an ascending sort key over
    the columns of `read_arc` and defaults to the archive date. Nulls sort last, and ties are broken by record id.

    Empty payloads get no special handling, and long payloads are not truncated. Invalid dates fall back to
    the Unix epoch. Duplicate records, including those from duplicate files, are all written. Other columns are
    ignored, and empty input produces a directory with no records.

    Returns the `path`, `offset` and `problem` of each corrupt section that could not be converted.
    """
    sort_key = F.col("archive_date") if precedence is None else precedence
    captures = _add_warc_fields(read_arc(files).withColumn("precedence", sort_key))
    is_dedup_candidate = (F.col("record_type") == "response") & (
        F.length("payload") >= min_revisit_bytes
    )
    # WARC tools expect SHA-1 digests, but SHA-1 has known collisions, so deduplicate on SHA-256.
    captures = captures.withColumn(
        "content", F.when(is_dedup_candidate, F.sha2("payload", 256))
    )

    rank_key = F.struct(
        F.col("precedence").isNull().alias("unranked"),
        "precedence",
        "record_id",
        "target_uri",
        "date",
    )
    index = materialize(
        captures.select("path", "offset", "problem", "content", rank_key.alias("first"))
    )
    originals = index.filter("content IS NOT NULL").groupBy("content")
    originals = (
        originals.agg(F.min("first").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        captures.filter("problem IS NULL"),
        materialize(originals),
        "content",
        skew_from=index,
    )
    write_records(
        _deduplicate_as_revisits(joined).select(_serialise_record().alias("record")),
        output_dir,
        ".warc.gz",
    )
    return index.filter("problem IS NOT NULL").select("path", "offset", "problem")


def read_warc(files: DataFrame) -> DataFrame:
    """Read records from plain or gzipped WARC files, given as `path` and `content` columns.

    Returns `path`, the record's `offset` in the decompressed file, the columns of `HEADER_FIELDS`, and the block as
    `http_headers` (null if absent) and `payload`. Corrupt data, such as a block that does not match its SHA-1
    digest, produces a row with `problem` set, and parsing resumes at the next record.
    """
    fields = ", ".join(f"{name} string" for name in HEADER_FIELDS)
    return parse_files(
        files,
        _parse_records,
        f"offset long, {fields}, http_headers binary, payload binary",
    )


def resolve_revisits(records: DataFrame, *col_names: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record that each revisit refers to."""
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        F.col("record_id").alias("refers_to"), F.struct(*col_names).alias("original")
    )
    return lookup_join(records, materialize(originals), "refers_to")


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest of binary data in uppercase base32. Every ten hex digits map to eight characters."""

    def hex_to_base32hex(digits: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digits, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    digits = let(F.sha1(data), hex_to_base32hex)
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def name_based_uuid(name: Column) -> Column:
    """Return the version 5 UUID of `name` in the URL namespace."""

    def format_uuid(digits: Column) -> Column:
        variant = F.translate(
            F.substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        parts = [
            F.substring(digits, pos, length)
            for pos, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return F.concat_ws(
            "-",
            *parts[:2],
            F.concat(F.lit("5"), parts[2]),
            F.concat(variant, parts[3]),
            parts[4],
        )

    return let(
        F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))),
        format_uuid,
    )


def _add_warc_fields(arc_records: DataFrame) -> DataFrame:
    """Add the WARC record id, date, type and target URI to ARC records."""
    is_info = F.col("url").startswith("filedesc://")
    is_http = F.col("http_headers").isNotNull()
    file_name = F.substring_index("path", "/", -1)
    record_key = F.concat_ws(
        " ", file_name, "offset", "archive_date", "url", F.crc32("payload")
    )
    # ARC dates are in GMT. Older ones may have only day or minute precision, and a few include milliseconds.
    timestamp = F.try_make_timestamp_ntz(
        *(
            F.substring(F.rpad("archive_date", 14, "0"), pos, length).cast("int")
            for pos, length in _DATE_FIELDS
        )
    )
    return arc_records.withColumns(
        {
            "record_type": F.when(is_info, "warcinfo")
            .when(is_http, "response")
            .otherwise("resource"),
            "record_id": F.concat(
                F.lit("<urn:uuid:"), name_based_uuid(record_key), F.lit(">")
            ),
            "date": F.coalesce(
                F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                F.lit(UNKNOWN_DATE),
            ),
            "target_uri": F.when(
                ~is_info,
                F.replace(F.replace("url", F.lit(" "), F.lit("%20")), F.lit("\r")),
            ),
            "ip": F.when(~is_info, F.nullif(F.col("ip"), F.lit("0.0.0.0"))),
            "content_type": F.when(
                is_http, "application/http; msgtype=response"
            ).otherwise(
                F.coalesce(
                    F.nullif(F.col("content_type"), F.lit("no-type")),
                    F.lit("application/octet-stream"),
                )
            ),
        }
    )


def _deduplicate_as_revisits(records: DataFrame) -> DataFrame:
    is_revisit = F.col("first.record_id") != F.col("record_id")
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    with_blocks = records.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "refers_to": F.when(is_revisit, F.col("first.record_id")),
            "refers_to_uri": F.when(is_revisit, F.col("first.target_uri")),
            "refers_to_date": F.when(is_revisit, F.col("first.date")),
            "payload_digest": F.when(
                F.col("record_type") != "warcinfo", _prefixed_digest("payload")
            ),
            "block": F.concat(F.coalesce("http_headers", F.lit(b"")), stored_payload),
        }
    )
    return with_blocks.withColumn("block_digest", _prefixed_digest("block"))


def _prefixed_digest(col_name: str) -> Column:
    return F.concat(F.lit("sha1:"), sha1_base32(F.col(col_name)))


def _serialise_record() -> Column:
    lines = [
        F.concat(F.lit(f"{field}: "), col_name)
        for col_name, field in HEADER_FIELDS.items()
    ]
    length_line = F.concat(F.lit("Content-Length: "), F.length("block").cast("string"))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length_line, F.lit("\r\n"))
    return F.concat(header.cast("binary"), "block", F.lit(b"\r\n\r\n"))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    in_corrupt_section = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        location = {"offset": stream.tell() - len(line)}
        if not line.startswith(b"WARC/"):
            if not in_corrupt_section:
                yield location | {"problem": "not the start of a record"}
            in_corrupt_section = True
            continue

        record = location | _parse_header(stream)
        length = record.pop("length", "")
        block_start = stream.tell()
        block = (
            read_exactly(stream, int(length))
            if length.isdecimal() and len(length) < 19
            else None
        )
        in_corrupt_section = block is None or stream.read(4) != b"\r\n\r\n"
        if in_corrupt_section:
            yield record | {
                "problem": "the declared length does not end at a record boundary"
            }
            stream.seek(block_start)
        elif not _matches_digest(block, record.get("block_digest", "")):
            yield record | {"problem": "the block does not match its digest"}
        else:
            is_http = record.get("content_type", "").startswith("application/http")
            yield record | (
                split_http_response(block) if is_http else {"payload": block}
            )


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Parse known header fields up to the next empty line. Leading whitespace marks a continuation line."""
    headers, col_name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            headers[col_name] = f"{headers.get(col_name, '')} {line.strip()}".strip()
        else:
            field, _, value = line.partition(":")
            col_name = _FIELD_TO_COLUMN.get(field.lower())
            headers[col_name] = value.strip()
    headers.pop(None, None)
    return headers


def _matches_digest(block: bytes, digest: str) -> bool:
    """Return whether a block matches a base32 or hex SHA-1 digest. Other algorithms are accepted unchecked."""
    algorithm, _, expected = digest.partition(":")
    if algorithm != "sha1":
        return True
    actual = hashlib.sha1(block).digest()
    return expected.upper() in (base64.b32encode(actual).decode(), actual.hex().upper())
