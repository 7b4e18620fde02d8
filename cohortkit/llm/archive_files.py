"""Shared I/O for ARC and WARC files, which are sequences of records, usually with one gzip member per record.

All I/O goes through Spark, so any storage that Spark supports works and a failed task leaves no partial file.
Each task holds one compressed file at a time and decompresses it record by record.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.files import HadoopFileSystem, join_path

_BATCH_BYTES = 1 << 22
_READ_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_END_OF_HEADERS = re.compile(rb"\n\r?\n")


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as `path` and `content` columns. Spark limits each binary file to 2 GB."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def parse_files(
    files: DataFrame,
    record_parser: Callable[[BinaryIO], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Parse each file with `record_parser` into one row per record: `path`, the `columns_ddl` columns and `problem`."""
    schema = StructType.fromDDL(f"path string, {columns_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(content: pa.Buffer) -> Iterator[dict]:
        stream = pa.BufferReader(content)
        is_gzipped = content[:2].to_pybytes() == b"\x1f\x8b"
        try:
            yield from record_parser(
                gzip.GzipFile(fileobj=stream)
                if is_gzipped
                else io.BufferedReader(stream)
            )
        except (EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"problem": f"the rest of the file cannot be unpacked: {error}"}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path, content in (
            pair
            for batch in batches
            for pair in zip(batch["path"].to_pylist(), batch["content"])
        ):
            for record in parse_file(content.as_buffer()):
                rows.append(record | {"path": path})
                n_bytes += 1000 + len(record.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        files.select("path", "content")
        .where(F.col("content").isNotNull())
        .mapInArrow(parse_partition, schema)
    )


def read_exactly(stream: BinaryIO, n_bytes: int) -> bytes | None:
    """Read `n_bytes`, or return None on early EOF. Reads in chunks so a corrupt length cannot force a huge allocation."""
    chunks = []
    while n_bytes and (chunk := stream.read(min(n_bytes, _READ_BYTES))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return None if n_bytes else b"".join(chunks)


def split_http_response(content: bytes) -> dict[str, bytes | None]:
    """Split a response into `http_headers` (including the blank line) and `payload`. Other content is all payload."""
    if content.startswith(b"HTTP/") and (match := _END_OF_HEADERS.search(content)):
        return {
            "http_headers": content[: match.end()],
            "payload": content[match.end() :],
        }
    return {"http_headers": None, "payload": content}


def write_records(
    records: DataFrame,
    folder: str,
    suffix: str,
    compression_level: int = 1,
    records_per_file: int = 20_000,
) -> None:
    """Write the binary `record` column to files in a new folder, with one gzip member per record.

    Record order is preserved within each partition, and file names end in `suffix`. The folder is published
    atomically.
    """

    @F.arrow_udf("binary")
    def gzip_without_last_byte(contents: pa.Array) -> pa.Array:
        members = (
            zlib.compress(content.as_buffer(), compression_level, _GZIP_WBITS)
            for content in contents
        )
        empty_member = zlib.compress(b"", compression_level, _GZIP_WBITS)
        return pa.array(
            [
                (member + empty_member if member[-1] else member)[:-1]
                for member in members
            ],
            pa.binary(),
        )

    # Spark has no binary sink, but its text sink copies bytes and appends a separator. A NUL separator restores each
    # member's last byte: the high byte of its uncompressed size, 0 below 16 MB. Larger ones get an empty member appended.
    lines = records.select(gzip_without_last_byte("record").cast("string"))
    fs = HadoopFileSystem(records.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists")

    def write(staging_folder: str) -> None:
        def rename(name: str) -> None:
            fs.move(
                join_path(staging_folder, name),
                join_path(staging_folder, name.removesuffix(".txt") + suffix),
            )

        lines.write.option("maxRecordsPerFile", records_per_file).text(
            staging_folder, compression="none", lineSep="\0"
        )
        map_concurrently(records.sparkSession, rename, fs.names(staging_folder))

    fs.publish_once(folder, write)
