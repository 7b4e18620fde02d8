"""CSV export and ingestion: round-trip exports, and validation and loading of incoming feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.stores import PhoneStore
from cohortkit.functions.arithmetic import is_set
from cohortkit.operators.columns import filter_equals, stack_tables
from cohortkit.operators.profiling import control_totals
from cohortkit.plans.sql_parts import PHONES_CTE
from cohortkit.runtime.workspace import new_shared_folder
from cohortkit.sources import dataset, deliveries
from cohortkit.sources.csv_files import read_csv, timestamped_path, write_csv
from cohortkit.sources.dataset import open_dataset
from cohortkit.sources.schemas import FEED_SCHEMAS, INPUT_TABLES, SCHEMAS

_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",\\r\\n]*)"""

_RECORDS_CTE = f"""
lines AS (
    SELECT *, row_ord = min(row_ord) OVER (PARTITION BY feed, file_name) AS is_header,
           CASE WHEN is_header THEN regexp_replace(line_text, '^' || chr(65279), '') ELSE line_text END AS line
    FROM csv_lines),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN
                  [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM lines),
headed AS (
    SELECT *, coalesce(len(fields) = len(header), false) AS is_well_formed
    FROM parsed JOIN (SELECT feed, file_name, fields AS header FROM parsed WHERE is_header) USING (feed, file_name)),
records AS (
    SELECT feed, file_name, row_ord, header, [nullif(nullif(field, ''), 'NaN') FOR field IN fields] AS fields
    FROM headed WHERE is_well_formed AND NOT is_header)"""


def _read_feed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return filter_equals(open_dataset(spark, folder).csv_lines, {"feed": feed})


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Export the seven input tables to CSV, reload them, and return control totals for reconciliation."""
    export_dir = new_shared_folder(spark, "csv-dataset")
    dataset.write_dataset(open_dataset(spark, folder), export_dir, INPUT_TABLES, "csv")
    loaded = dataset.load_dataset(spark, export_dir)
    return stack_tables(
        {name: control_totals(loaded[name]) for name in INPUT_TABLES}, "table_name"
    )


LOAD_DATASET_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT cells) AS n_distinct_rows,
               coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_null_cells,
               coalesce(sum(list_sum([length(text) FOR text IN list_where(cells, is_text)])), 0)::BIGINT AS n_text_chars
        FROM (SELECT [nullif(nullif(cell, ''), CASE WHEN types[i] = 'DOUBLE' THEN 'nan' ELSE 'NaN' END)
                      FOR cell, i IN raw] AS cells, [type = 'VARCHAR' FOR type IN types] AS is_text
              FROM (SELECT [UNPACK(COLUMNS(*)::VARCHAR)] AS raw, [UNPACK(typeof(COLUMNS(*)))] AS types FROM {table}))"""
    for table in INPUT_TABLES
)


def csv_sink(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Export the phone table, including special characters, as CSV to a timestamped path and read it back."""
    phones = open_dataset(spark, folder).device_brands
    path = timestamped_path(spark, new_shared_folder(spark, "export"), "device_brands")
    return read_csv(
        spark, write_csv(phones, path, single_file=single_file), phones.schema
    )


CSV_SINK_SQL = """
SELECT row_ord, nullif(nullif(device_id, ''), 'NaN') AS device_id,
       nullif(nullif(phone_brand, ''), 'NaN') AS phone_brand, nullif(nullif(device_model, ''), 'NaN') AS device_model
FROM device_brands"""


def csv_sink_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Export `app_events` as gzipped CSV and return the export's per-app totals for reconciliation with the source."""
    path = timestamped_path(spark, new_shared_folder(spark, "export"), "app_events")
    write_csv(open_dataset(spark, folder).app_events, path, compression="gzip")
    return (
        read_csv(spark, path, SCHEMAS["app_events"])
        .groupBy("app_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("event_id").alias("n_events"),
            F.count_if(is_set("is_installed")).alias("n_installed"),
            F.count_if(is_set("is_active")).alias("n_active"),
            F.count_if(F.isnull("is_installed") | F.isnull("is_active")).alias(
                "n_null_flags"
            ),
        )
    )


CSV_SINK_COMPRESSED_SQL = """
SELECT app_id, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(*) FILTER (is_installed = 1) AS n_installed, count(*) FILTER (is_active = 1) AS n_active,
       count(*) FILTER (is_installed IS NULL OR is_active IS NULL) AS n_null_flags
FROM app_events GROUP BY app_id"""


def csv_scan_typed(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the training device feed with an explicit schema, quarantining lines that are malformed or lack an age."""
    scan = deliveries.scan_typed(
        _read_feed_lines(spark, folder, "train"),
        FEED_SCHEMAS["train"],
        required=["age"],
    )
    return scan.quarantine(
        quarantine or new_shared_folder(spark, "quarantine")
    ).withColumnRenamed("group", "demo_group")


CSV_SCAN_TYPED_SQL = f"""WITH {_RECORDS_CTE}
SELECT row_ord, fields[list_position(header, 'device_id')] AS device_id,
       fields[list_position(header, 'gender')] AS gender,
       try_cast(regexp_extract(fields[list_position(header, 'age')], '^-?[0-9]+$') AS TINYINT) AS age,
       fields[list_position(header, 'group')] AS demo_group
FROM records WHERE feed = 'train' AND age IS NOT NULL"""


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each file in the events feed from all its values."""
    return deliveries.infer_columns(_read_feed_lines(spark, folder, "events")).drop(
        "feed"
    )


CSV_SCAN_INFERRED_SQL = f"""WITH {_RECORDS_CTE},
cells AS (
    SELECT file_name, column_name, fields[list_position(header, column_name)] AS text,
           try_cast(regexp_extract(text, '^-?[0-9]+$') AS BIGINT) AS whole
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records WHERE feed = 'events'))
SELECT file_name, column_name,
       CASE WHEN count(text) = 0 THEN 'string' WHEN count(whole) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(text) AS n_values,
       CASE WHEN data_type = 'bigint' THEN min(whole) END AS min_value,
       CASE WHEN data_type = 'bigint' THEN max(whole) END AS max_value
FROM cells GROUP BY file_name, column_name"""


def csv_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each incoming file's valid and malformed line counts, and how its header differs from the feed schema."""
    return deliveries.check_files(open_dataset(spark, folder).csv_lines)


CSV_DELIVERY_CHECK_SQL = f"""WITH {_RECORDS_CTE},
files AS (
    SELECT feed, file_name, coalesce(header, []) AS names, count(*) - 1 AS n_lines,
           count(*) FILTER (NOT is_header AND line_text = '') AS n_empty,
           count(*) FILTER (NOT is_header AND line_text <> '' AND is_well_formed) AS n_good,
           CASE feed WHEN 'train' THEN ['device_id', 'gender', 'age', 'group']
                     WHEN 'brands' THEN ['device_id', 'phone_brand', 'device_model']
                     WHEN 'events' THEN ['event_id', 'device_id', 'event_ts', 'longitude', 'latitude']
                     ELSE [] END AS declared
    FROM headed GROUP BY feed, file_name, header)
SELECT feed, file_name, n_lines, n_empty, n_good, n_lines - n_empty - n_good AS n_malformed,
       coalesce(array_to_string([name FOR name IN declared IF NOT list_contains(names, name)], ','), '')
           AS missing_columns,
       len([name FOR name IN names IF NOT list_contains(declared, name)]) AS n_extra_columns
FROM files"""


def brand_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the brands feed into the stored phone table and return it, keeping the first record for each device."""
    store = PhoneStore(spark, new_shared_folder(spark, "phones"))
    store.start_from(open_dataset(spark, folder).device_brands)
    store.merge_delivery("brands", _read_feed_lines(spark, folder, "brands"))
    return store.table.read()


BRAND_DELIVERY_MERGE_SQL = f"""WITH {PHONES_CTE}, {_RECORDS_CTE},
delivered AS (
    SELECT fields[list_position(header, 'device_id')] AS device_id,
           fields[list_position(header, 'phone_brand')] AS phone_brand,
           fields[list_position(header, 'device_model')] AS device_model
    FROM records WHERE feed = 'brands' AND device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY row_ord) = 1)
SELECT *, 'table' AS origin FROM phones
UNION ALL SELECT *, 'feed' FROM delivered ANTI JOIN phones USING (device_id)"""
