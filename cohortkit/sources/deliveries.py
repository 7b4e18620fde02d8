"""Validate and load delivered CSV files that may have inconsistent headers or malformed lines.

Deliveries are represented as a DataFrame of lines (`schemas.SCHEMAS["csv_lines"]`), so even a single large
file is processed in parallel. A file is identified by its feed and file name, and its first line is its
header. Each header is parsed once and joined to the file's lines, so no file is collected onto one node.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from cohortkit.functions.csv_text import (
    missing_as_null,
    infer_column_type,
    parse_csv_line,
    parse_integer,
    strip_byte_order_mark,
)
from cohortkit.operators.joins import lookup_join, prepare_small_join_side
from cohortkit.operators.ordering import add_row_index
from cohortkit.sources.schemas import FEED_SCHEMAS, SCHEMAS


@dataclass(frozen=True)
class ScanResult:
    """A delivery split into accepted typed rows and rejected lines. Each data line is in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, folder: str) -> DataFrame:
        """Write rejected lines, with file, position and reason, to a new directory and return the accepted rows."""
        self.rejected.write.parquet(folder)
        return self.accepted


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's files into a DataFrame of lines, numbered by file name and then by position in the file."""
    lines = spark.read.text(path).select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    return add_row_index(lines, ["file_name", "place"], "row_ord").select(
        *SCHEMAS["csv_lines"].names
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding its file's `header`, its `fields`, `is_header` and any parse error as `flaw`.

    `header` and `fields` are null where the quoting is invalid.
    """
    lines = lines.withColumn(
        "file", F.concat_ws(":", F.length("feed"), "feed", "file_name")
    )
    headers = lines.groupBy("file").agg(
        F.min("row_ord").alias("header_ord"),
        F.min_by("line_text", "row_ord").alias("header"),
    )
    headers = prepare_small_join_side(
        headers.withColumn(
            "header", parse_csv_line(strip_byte_order_mark(F.col("header")))
        )
    )
    parse_error = (
        F.when(F.col("header").isNull(), "broken header")
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.size("fields") == F.size("header"), None)
        .when(F.col("line_text") == "", "empty line")
        .when(F.size("fields") < F.size("header"), "too few fields")
        .otherwise("too many fields")
    )
    # Explode a one-element array to parse each line once; a plain column is re-evaluated in every filter predicate.
    return (
        lookup_join(lines, headers, "file", "inner")
        .withColumn("fields", F.explode(F.array(parse_csv_line(F.col("line_text")))))
        .withColumns(
            {"is_header": F.col("row_ord") == F.col("header_ord"), "flaw": parse_error}
        )
        .drop("file", "header_ord")
    )


def scan_typed(
    lines: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> ScanResult:
    """Validate and cast lines against a schema, matching columns by each file's own header.

    Accepted rows have `row_ord` and the schema columns; columns missing from a file are null. A line is
    rejected if it is malformed, if a value cannot be cast to its type, or if a `required` value is missing.
    """
    typed_columns = []
    rejection_reasons = [F.col("flaw")]
    for field in schema:
        text = missing_as_null(
            F.get("fields", (F.array_position("header", field.name) - 1).cast("int"))
        )
        type_name = field.dataType.simpleString()
        is_integer = isinstance(field.dataType, IntegralType)
        value = (
            parse_integer(text, type_name)
            if is_integer
            else text.try_cast(field.dataType)
        )
        typed_columns.append(value.alias(field.name))
        rejection_reasons.append(
            F.when(
                text.isNotNull() & value.isNull(), f"{field.name} is not a {type_name}"
            )
        )
        if field.name in required:
            rejection_reasons.append(F.when(text.isNull(), f"{field.name} is missing"))

    validated_df = (
        parse_lines(lines)
        .filter(~F.col("is_header"))
        .withColumn("reason", F.coalesce(*rejection_reasons))
    )
    return ScanResult(
        accepted=validated_df.filter(F.col("reason").isNull()).select(
            "row_ord", *typed_columns
        ),
        rejected=validated_df.filter(F.col("reason").isNotNull()).select(
            "feed", "file_name", "row_ord", "reason", "line_text"
        ),
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Profile each file's columns: inferred type, non-null count and, for integer columns, min and max.

    Malformed lines are ignored. If a header has duplicate column names, the first occurrence is used.
    """
    records = parse_lines(lines).filter(~F.col("is_header") & F.col("flaw").isNull())
    name_value_pairs = F.transform(
        F.array_distinct("header"),
        lambda name: F.struct(
            name.alias("column_name"),
            F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias(
                "text"
            ),
        ),
    )
    value = missing_as_null(F.col("text"))
    int_value = parse_integer(value, "bigint")
    is_integer_column = F.col("data_type") == "bigint"
    return (
        records.select("feed", "file_name", F.inline(name_value_pairs))
        .groupBy("feed", "file_name", "column_name")
        .agg(
            infer_column_type(value).alias("data_type"),
            F.count(value).alias("n_values"),
            F.min(int_value).alias("min_value"),
            F.max(int_value).alias("max_value"),
        )
        .withColumns(
            {
                name: F.when(is_integer_column, F.col(name))
                for name in ("min_value", "max_value")
            }
        )
    )


def check_files(
    lines: DataFrame, feed_schemas: Mapping[str, StructType] = FEED_SCHEMAS
) -> DataFrame:
    """Count each file's empty, valid and malformed lines, and compare its header with the feed's schema."""
    is_data = ~F.col("is_header")
    is_empty = F.col("line_text") == ""
    empty_array = F.array().cast("array<string>")
    columns_by_feed = (
        F.when(F.col("feed") == feed, F.lit(schema.names))
        for feed, schema in feed_schemas.items()
    )
    expected_columns = F.coalesce(*columns_by_feed, empty_array)
    header = F.coalesce("header", empty_array)
    extra_columns = F.filter(
        header, lambda name: ~F.array_contains(expected_columns, name)
    )
    return (
        parse_lines(lines)
        .groupBy("feed", "file_name", "header")
        .agg(
            F.count_if(is_data).alias("n_lines"),
            F.count_if(is_data & is_empty).alias("n_empty"),
            F.count_if(is_data & ~is_empty & F.col("flaw").isNull()).alias("n_good"),
        )
        .withColumns(
            {
                "n_malformed": F.col("n_lines") - F.col("n_empty") - F.col("n_good"),
                "missing_columns": F.array_join(
                    F.array_except(expected_columns, header), ","
                ),
                "n_extra_columns": F.size(extra_columns).cast("bigint"),
            }
        )
        .drop("header")
    )
