"""Read and write the input tables as a dataset backed by a directory of Parquet or CSV files."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from cohortkit.operators.ordering import add_row_index
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.files import HadoopFileSystem, join_path
from cohortkit.sources.csv_files import file_order_key, read_csv, read_header, write_csv
from cohortkit.sources.schemas import (
    INPUT_TABLES,
    RAW_COLUMN_NAMES,
    RAW_FILE_NAMES,
    SCHEMAS,
    TEMPLATE,
    template_schema,
)


def _table_property(name: str, doc: str) -> property:
    return property(lambda dataset: dataset[name], doc=doc)


class Dataset:
    """Lazily loaded tables, accessed as `dataset.app_events` or `dataset["app_events"]`."""

    train_devices = _table_property("train_devices", "Labelled devices, one row each.")
    test_devices = _table_property("test_devices", "Devices to score, one row each.")
    device_brands = _table_property(
        "device_brands", "Each device's phone. A device may have several rows."
    )
    device_events = _table_property(
        "device_events", "Reports sent by devices. Rows with one event_id are copies."
    )
    app_events = _table_property("app_events", "The apps listed in each event.")
    app_labels = _table_property("app_labels", "The labels of each app, many to many.")
    label_categories = _table_property(
        "label_categories", "What each label means, one row per label."
    )
    submission_template = _table_property(
        TEMPLATE, "The ids and class columns of the output file."
    )
    csv_lines = _table_property("csv_lines", "Delivered CSV files as unparsed lines.")

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._read = functools.cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Dataset":
        """Create a dataset containing only the given tables."""

        def get_table(name: str) -> DataFrame:
            if name not in tables:
                raise KeyError(
                    f"table {name} was not loaded; this data set has {list(tables)}"
                )
            return tables[name]

        return cls(get_table)


def open_dataset(
    spark: SparkSession, folder: str, category_file: str | None = None
) -> Dataset:
    """Return a dataset that loads each table from `folder` with its declared schema on first access."""
    return Dataset(
        functools.partial(read_table, spark, folder, category_file=category_file)
    )


def load_dataset(
    spark: SparkSession,
    folder: str,
    table_names: Iterable[str] = INPUT_TABLES,
    category_file: str | None = None,
) -> Dataset:
    """Open the given tables eagerly to fail fast on missing files or columns.

    `schemas.DEVICE_LISTS` and `schemas.SUPPORT_TABLES` define the two commonly used subsets.
    """
    table_names = list(table_names)
    loader = functools.partial(
        read_table, spark, folder, verify=True, category_file=category_file
    )
    return Dataset.of(
        **dict(zip(table_names, map_concurrently(spark, loader, table_names)))
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    verify: bool = False,
    category_file: str | None = None,
) -> DataFrame:
    """Read `name.parquet`, falling back to the table's CSV file or directory.

    CSV headers are always checked for missing columns; Parquet footers only if `verify` is set. `category_file`
    overrides the file name for `label_categories` in `folder`. Its `game` column is optional and defaults to null.
    """
    use_category_file = name == "label_categories" and category_file is not None
    path = _find_table(
        spark, folder, name, category_file if use_category_file else None
    )
    optional = ["game"] * use_category_file
    is_csv = not path.endswith(".parquet")
    if not (is_csv or verify or name == TEMPLATE):
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    file_columns = (
        read_header(spark, path) if is_csv else spark.read.parquet(path).columns
    )
    schema = template_schema(file_columns) if name == TEMPLATE else SCHEMAS[name]
    if is_csv:
        options = {
            "header": file_columns,
            "aliases": RAW_COLUMN_NAMES,
            "optional": optional,
            "order_column": "row_ord",
        }
        return read_csv(spark, path, schema, **options)
    missing_required = [
        column_name
        for column_name in schema.names
        if column_name not in file_columns + optional
    ]
    if missing_required:
        raise ValueError(
            f"{path} lacks the declared columns {missing_required}; it has {file_columns}"
        )
    return spark.read.schema(schema).parquet(path)


def read_template_ids(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the submission template's `device_id`s, with a row index in file order as the column `name`."""
    path = _find_table(spark, folder, TEMPLATE)
    if path.endswith(".parquet"):
        return add_row_index(
            spark.read.parquet(path).select("device_id", file_order_key().alias(name)),
            [name],
            name,
        )
    return read_csv(
        spark,
        path,
        DataType.fromDDL(f"device_id string, {name} bigint"),
        order_column=name,
    )


def _find_table(
    spark: SparkSession, folder: str, name: str, file_name: str | None = None
) -> str:
    fs = HadoopFileSystem(spark)
    candidates = (
        [file_name]
        if file_name
        else [f"{name}.parquet", *RAW_FILE_NAMES.get(name, ()), f"{name}.csv"]
    )
    for candidate in candidates:
        if fs.exists(join_path(folder, candidate)):
            return join_path(folder, candidate)
    raise FileNotFoundError(
        f"table {name} is missing from {folder}; looked for {', '.join(candidates)}"
    )


def write_dataset(
    dataset: Dataset,
    folder: str,
    table_names: Iterable[str],
    file_format: str = "parquet",
) -> None:
    """Write the given tables as 'parquet' or 'csv', in the layout expected by `open_dataset`."""
    writers = {"parquet": lambda df, path: df.write.parquet(path), "csv": write_csv}
    if file_format not in writers:
        raise ValueError(
            f"file_format must be one of {list(writers)}, not {file_format!r}"
        )
    table_names = list(table_names)

    def write_table(name: str) -> None:
        writers[file_format](dataset[name], join_path(folder, f"{name}.{file_format}"))

    map_concurrently(dataset[table_names[0]].sparkSession, write_table, table_names)
