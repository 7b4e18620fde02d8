"""Strict parsing of CSV lines and fields.

Spark's built-in CSV reader silently repairs malformed quoting. Delivered files must be validated
instead, so these expressions accept only records that conform to RFC 4180.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NaN")

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_line(line: Column) -> Column:
    """Parse a line into unquoted, untrimmed fields. Return null unless it is exactly one valid record."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~line.rlike(r'["\r\n]')
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM) from the line."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def missing_as_null(field: Column) -> Column:
    """Replace values listed in `MISSING_MARKERS` with null."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def parse_integer(field: Column, integer_type: str) -> Column:
    """Cast digits with an optional minus sign to `integer_type`. Return null for other input or on overflow."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(integer_type))


def infer_column_type(field: Column) -> Column:
    """Aggregate to the narrowest type that fits all non-null values: 'bigint', 'double' or 'string'.

    Defaults to 'string' if there are no non-null values.
    """
    type_rank = (
        F.when(parse_integer(field, "bigint").isNotNull(), 0)
        .when(field.rlike(_DECIMAL_PATTERN), 1)
        .when(field.isNotNull(), 2)
    )
    return F.lit(["bigint", "double", "string"])[F.coalesce(F.max(type_rank), F.lit(2))]
