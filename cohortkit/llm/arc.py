"""Reader for ARC, the web archive format that preceded WARC.

A file starts with a `filedesc://` record that declares the version. Each record consists of a header line with
version-specific fields, followed by content whose length in bytes is given by the last header field.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from cohortkit.llm.archive_files import parse_files, read_exactly, split_http_response

ARC_COLUMNS = (
    "offset long, version int, url string, ip string, archive_date string, content_type string, status string, "
    "checksum string, location string, http_headers binary, payload binary"
)

# Crawlers left spaces in URLs and content types, so fields are located relative to the IP address and the date.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<archive_date>\d{8,17}) (?P<content_type>.*?)"
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + r" (?P<length>\d{1,18})\r?\n", re.ASCII),
    2: re.compile(
        _COMMON_FIELDS
        + r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>.+?) \d+ \S+ (?P<length>\d{1,18})\r?\n",
        re.ASCII,
    ),
}
_MAX_LINE_BYTES = 1 << 20


def read_arc(files: DataFrame) -> DataFrame:
    """Parse records from plain or gzipped ARC files (version 1 or 2), given as `path` and `content` columns.

    Returns `path`, the record's `offset` in the decompressed file, `version`, the header fields, and the content
    split into `http_headers` (null unless it is an HTTP response) and `payload`. Fields that are "-" or absent in
    version 1 are null. In concatenated files, the version may change at each `filedesc` record.

    Corrupt data produces a row with `problem` set, and parsing resumes at the next header line. Null and empty files
    produce no records. Other input columns are ignored.
    """
    return parse_files(files, _parse_records, ARC_COLUMNS)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, in_corrupt_region = None, False
    while raw_line := stream.readline(_MAX_LINE_BYTES):
        if raw_line.isspace():
            continue
        line = raw_line.decode(errors="replace")
        content_start = stream.tell()
        offset_field = {"offset": content_start - len(raw_line)}
        if line.startswith("filedesc://"):
            version = {b"1 ": 1, b"2 ": 2}.get(stream.read(2))
            stream.seek(content_start)
        if not (header := version and _HEADER_LINES[version].fullmatch(line)):
            if not in_corrupt_region:
                yield offset_field | {
                    "problem": (
                        "not a header line"
                        if version
                        else "no version block of version 1 or 2"
                    )
                }
            in_corrupt_region = True
            continue

        fields = {
            name: None if value == "-" else value
            for name, value in header.groupdict().items()
        }
        content = read_exactly(stream, int(fields.pop("length")))
        record = offset_field | fields | {"version": version}
        # Some writers include the version block's trailing newline in its length.
        in_corrupt_region = content is None or not (
            line.startswith("filedesc://") or stream.read(1) in (b"\n", b"\r", b"")
        )
        if in_corrupt_region:
            yield record | {
                "problem": "the declared length does not end at a record boundary"
            }
            stream.seek(content_start)
        else:
            yield record | split_http_response(content)
