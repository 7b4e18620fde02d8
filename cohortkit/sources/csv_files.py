"""Read and write CSV files with a header: comma-separated UTF-8 with RFC 4180 quoting.

Null is written as an empty field. Empty fields and NaN are read as null. Every other value
survives a round trip, including leading and trailing whitespace, quotes, backslashes and line breaks.
"""

import itertools
import posixpath
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cohortkit.functions.csv_text import (
    missing_as_null,
    infer_column_type,
    parse_csv_line,
    strip_byte_order_mark,
)
from cohortkit.functions.names import column
from cohortkit.functions.text import format_datetime
from cohortkit.operators.ordering import add_row_index, running_total
from cohortkit.runtime.files import HadoopFileSystem, join_path
from cohortkit.runtime.workspace import materialize

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_POSITION_COLUMN = "_place"


def scan_csv(
    spark: SparkSession,
    path: str,
    header: list[str],
    multiline: bool = True,
    order_column: str | None = None,
) -> DataFrame:
    """Read CSV files as string columns, failing on a header mismatch or a malformed record.

    Spark cannot split files in `multiline` mode, which is fine as long as each file fits in one input partition.
    Larger files are read as lines in parallel, and multiline records are reassembled by matching quotes.
    If `order_column` is set, prepend a zero-based row index ordered by file name and position in the file.
    """
    if multiline and _has_large_files(spark, path):
        df = _parse_records(
            _merge_multiline_records(_read_numbered_lines(spark, path), path),
            path,
            header,
        )
    else:
        options = {
            **_DIALECT,
            "multiLine": multiline,
            "mode": "FAILFAST",
            "enforceSchema": False,
        }
        df = (
            spark.read.options(**options)
            .schema(_string_schema(header))
            .csv(path)
            .withColumn(_POSITION_COLUMN, file_order_key())
        )
    if order_column:
        df = add_row_index(df, [_POSITION_COLUMN], order_column)
    return df.select(*map(column, [order_column, *header] if order_column else header))


def file_order_key() -> Column:
    """Return a sort key that orders rows by file name and position. Only valid directly on a file scan."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("id"),
    )


def _has_large_files(spark: SparkSession, path: str) -> bool:
    """Return whether any splittable file exceeds the maximum input partition size. Reads only file metadata."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return not files.filter(
        (F.col("length") > max_partition_bytes) & ~F.col("path").endswith(".gz")
    ).isEmpty()


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its global line number and its file's `header_line`. Sorts only one row per split."""
    raw_lines = spark.read.text(path, lineSep="\n").select(
        "value", file_order_key().alias(_POSITION_COLUMN)
    )
    lines = materialize(raw_lines).select("value", f"{_POSITION_COLUMN}.*")
    split_keys = ["file_path", "file_block_start"]
    split_sizes = lines.groupBy(split_keys).agg(
        F.count("*").alias("n"), F.max("id").alias("last_id")
    )
    header_line = F.min(F.col("last_line") - F.col("n") + 1).over(
        Window.partitionBy("file_path")
    )
    split_offsets = materialize(
        running_total(split_sizes, split_keys, "n", "last_line").withColumn(
            "header_line", header_line
        )
    )
    line_number = F.col("last_line") - F.col("last_id") + F.col("id")
    return lines.join(split_offsets, split_keys).select(
        "value", "header_line", line_number.alias(_POSITION_COLUMN)
    )


def _merge_multiline_records(lines: DataFrame, path: str) -> DataFrame:
    """Merge each multiline record into one row. Only its first and last lines have an odd number of quotes."""
    boundary_lines = lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).select(
        _POSITION_COLUMN, "header_line"
    )
    boundary_pairs = add_row_index(
        materialize(boundary_lines), [_POSITION_COLUMN], "n"
    ).groupBy("header_line", F.floor(F.col("n") / 2))
    span = F.when(
        F.count("*") == 2, F.sequence(F.min(_POSITION_COLUMN), F.max(_POSITION_COLUMN))
    )
    spans = boundary_pairs.agg(
        span.otherwise(F.raise_error(f"{path}: a quote is never closed")).alias("span")
    )
    multiline_positions = materialize(
        spans.select(
            F.col("span")[0].alias("first"), F.explode("span").alias(_POSITION_COLUMN)
        )
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(_POSITION_COLUMN, "value")))["value"], "\n"
    )
    multiline_records = (
        lines.join(multiline_positions, _POSITION_COLUMN)
        .groupBy("header_line", "first")
        .agg(record_text.alias("value"))
    )
    return lines.join(multiline_positions, _POSITION_COLUMN, "left_anti").unionByName(
        multiline_records.withColumnRenamed("first", _POSITION_COLUMN)
    )


def _parse_records(records: DataFrame, path: str, header: list[str]) -> DataFrame:
    is_header = F.col(_POSITION_COLUMN) == F.col("header_line")
    text = F.regexp_replace("value", r"\r\z", "")
    fields = F.col("fields")
    parsed = parse_csv_line(
        F.when(is_header, strip_byte_order_mark(text)).otherwise(text)
    )
    is_valid = F.when(is_header, fields == F.lit(header)).otherwise(
        F.size(fields) == len(header)
    )
    error_message = F.concat(
        F.lit(f"{path}: this does not fit the header {header}: "), "value"
    )
    return (
        records.filter(text != "")
        .withColumn("fields", F.explode(F.array(parsed)))
        .filter(F.when(is_valid, ~is_header).otherwise(F.raise_error(error_message)))
        .select(
            _POSITION_COLUMN,
            *(
                F.nullif(fields[index], F.lit("")).alias(name)
                for index, name in enumerate(header)
            ),
        )
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    return spark.read.options(**_DIALECT).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: list[str] | None = None,
    aliases: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    order_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, matching columns by header name.

    Columns not in the schema are ignored. Missing columns and values that cannot be cast raise an error.

    Args:
        header: the result of `read_header`, if already available.
        aliases: mapping from schema column names to alternative header names.
        optional: schema columns to fill with null if missing from the files.
        order_column: a schema column to fill with the row index, in file order, if missing from the files.
    """
    header = header or read_header(spark, path)
    source_columns = {
        name: name if name in header else (aliases or {}).get(name)
        for name in schema.names
    }
    missing = [name for name, source in source_columns.items() if source not in header]
    missing_required = [
        name for name in missing if name != order_column and name not in optional
    ]
    if missing_required:
        raise ValueError(
            f"{path} lacks the declared columns {missing_required}; its header is {header}"
        )

    non_string_columns = {
        source_columns[field.name]
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    has_string_columns = not non_string_columns.issuperset(header)
    raw_df = scan_csv(
        spark,
        path,
        header,
        has_string_columns,
        order_column if order_column in missing else None,
    )

    def build_column(field: StructField) -> Column:
        if field.name not in missing:
            return _cast_field(column(source_columns[field.name]), field, path)
        return (
            column(field.name)
            if field.name == order_column
            else F.lit(None).cast(field.dataType).alias(field.name)
        )

    return raw_df.select(*map(build_column, schema))


def _string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_field(text: Column, field: StructField, path: str) -> Column:
    text = missing_as_null(text)
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    error_message = F.concat(
        F.lit(f"{path}: {field.name} is not a {field.dataType.simpleString()}: "), text
    )
    value = F.coalesce(
        text.try_cast(field.dataType),
        F.when(text.isNotNull(), F.raise_error(error_message)),
    )
    return value.alias(field.name)


def read_csv_inferred(
    spark: SparkSession, path: str, forced: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Read CSV, inferring each column's type as the first of bigint, double or string that fits all its values.

    `forced` overrides the inferred types by column name; columns not in the files are ignored.
    """
    raw_df = read_csv(spark, path, _string_schema(read_header(spark, path)))
    inferred_types = raw_df.agg(
        *(infer_column_type(column(name)) for name in raw_df.columns)
    ).first()
    types = {
        name: DataType.fromDDL(type_name)
        for name, type_name in zip(raw_df.columns, inferred_types)
    } | dict(forced or {})
    schema = StructType([StructField(name, types[name]) for name in raw_df.columns])
    return read_csv(spark, path, schema)


def write_csv(
    table: DataFrame, path: str, *, compression: str = "none", single_file: bool = False
) -> str:
    """Write a DataFrame to a new directory of CSV files, each with a header, and return its path.

    `single_file` repartitions to a single partition and is intended for small exports only.
    """
    output_df = table.repartition(1) if single_file else table
    output_df.write.options(
        **_DIALECT, compression=compression, timestampNTZFormat=_TIME_FORMAT
    ).csv(path)
    return path


def write_csv_file(table: DataFrame, path: str, order_by: str) -> str:
    """Write a single new CSV file sorted by `order_by`, excluding that column. One task writes all rows."""
    fs = HadoopFileSystem(table.sparkSession)
    with fs.staging_folder(posixpath.dirname(path)) as staging_dir:
        sorted_df = (
            table.repartition(1).sortWithinPartitions(column(order_by)).drop(order_by)
        )
        temp_dir = write_csv(sorted_df, join_path(staging_dir, "draft"))
        [part_file] = fs.names(temp_dir)
        fs.move(join_path(temp_dir, part_file), path)
    return path


def timestamped_path(
    spark: SparkSession,
    folder: str,
    name: str,
    now: datetime | None = None,
    suffix: str = "",
) -> str:
    """An unused path like `folder/name_2024-03-07_08Hr-48Min`.

    A second export within the same minute becomes `name_2_2024-...`; nothing is ever overwritten.
    """
    fs = HadoopFileSystem(spark)
    timestamp = format_datetime(now)
    names = itertools.chain(
        [name], (f"{name}_{number}" for number in itertools.count(2))
    )
    paths = (
        join_path(folder, f"{candidate}_{timestamp}{suffix}") for candidate in names
    )
    return next(path for path in paths if not fs.exists(path))
