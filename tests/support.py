"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import contextlib
import io
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the folder's Parquet files as views."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            source = file / "*.parquet" if file.is_dir() else file
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so that rounding errors can only affect ties."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_table(t if isinstance(t, pa.Table) else t.toArrow())
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_nested(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, f"{name}: {mismatches[:5]}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return [
        tuple(row)
        for row in sorted(
            df.collect(), key=lambda row: [(v is not None, v) for v in row]
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcasting so that joins shuffle, as they do when both sides are large."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def with_many_partitions(spark: SparkSession):
    """Temporarily disable AQE partition coalescing so that small shuffles use multiple tasks, as large ones do."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
