"""Categorical encodings and feature pipelines, fitted on training devices and applied to any split."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.devices import (
    PHONE_COLUMNS,
    coded_phones,
    event_counts,
    first_phones,
    filter_by_split,
    get_all_devices,
    join_feature_blocks,
)
from cohortkit.functions.text import as_category
from cohortkit.ml.classifier import feature_array
from cohortkit.ml.compose import Chain, FeatureUnion
from cohortkit.ml.encoders import BrandModelEncoder, CountEncoder, OrdinalEncoder
from cohortkit.ml.one_hot import OneHotEncoder
from cohortkit.ml.stage import get_feature_columns, with_settings
from cohortkit.ml.steps import ConstantImputer, FeatureColumnSelector, TextNormaliser
from cohortkit.operators.columns import fill_null_column
from cohortkit.plans.sql_parts import (
    ENCODED_PHONES_CTE,
    EVENT_COUNTS_CTE,
    LISTED_DEVICES_CTE,
    PHONES_CTE,
)
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import Dataset, open_dataset

# Ordinal-encodes `brand` and `model` in the `named` CTE, ranking only values from its training rows.
_ENCODED_CTE = """coded AS (
    SELECT named.* REPLACE (coalesce(brands.code, -1) AS brand, coalesce(models.code, -1) AS model) FROM named
    LEFT JOIN (SELECT DISTINCT brand, dense_rank() OVER (ORDER BY brand) - 1 AS code
               FROM named WHERE split = 'train') brands ON brands.brand = named.brand
    LEFT JOIN (SELECT DISTINCT model, dense_rank() OVER (ORDER BY model) - 1 AS code
               FROM named WHERE split = 'train') models ON models.model = named.model)"""


def _materialize_devices_with_phones(
    data: Dataset, *extra_features: DataFrame
) -> DataFrame:
    """Join devices to phones and extra features, materializing the result because fit and transform both read it."""
    device_ids = get_all_devices(data).select("split", "device_id")
    return materialize(
        join_feature_blocks(device_ids, first_phones(data), *extra_features)
    )


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode each device's phone brand and model."""
    return coded_phones(open_dataset(spark, folder))


ORDINAL_ENCODE_SQL = f"WITH {ENCODED_PHONES_CTE} SELECT * FROM coded_phones"


def label_encode(
    spark: SparkSession, folder: str, fail_on_unseen: bool = False
) -> DataFrame:
    """Encode test devices' phone models using the training categories. Unseen values map to -1 by default."""
    devices = _materialize_devices_with_phones(open_dataset(spark, folder)).withColumn(
        "code", F.col("device_model")
    )
    encoder = OrdinalEncoder(columns=["code"], fail_on_unseen=fail_on_unseen).fit(
        filter_by_split(devices, "train")
    )
    return encoder.transform(
        filter_by_split(devices, "test").select("device_id", "device_model", "code")
    )


LABEL_ENCODE_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE},
named AS (SELECT *, phone_brand AS brand, device_model AS model FROM listed LEFT JOIN phones USING (device_id)),
{_ENCODED_CTE}
SELECT device_id, device_model, model AS code FROM coded WHERE split = 'test'"""


def brand_model_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the brand and the brand-model combination of each training and test device."""
    devices = _materialize_devices_with_phones(open_dataset(spark, folder))
    return BrandModelEncoder().fit(filter_by_split(devices, "train")).transform(devices)


BRAND_MODEL_ENCODE_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE},
named AS (
    SELECT split, device_id, phone_brand AS brand, phone_brand || device_model AS model
    FROM listed LEFT JOIN phones USING (device_id)),
{_ENCODED_CTE}
SELECT * FROM coded"""


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training and test device's event count and a one-hot column per brand seen in training.

    If the brands exceed the column limit, return the same matrix in sparse long format, keeping every device.
    """
    data = open_dataset(spark, folder)
    devices = fill_null_column(
        _materialize_devices_with_phones(data, event_counts(data, "event_count")),
        "event_count",
        0,
    )
    devices = devices.select("split", "device_id", "phone_brand", "event_count")
    encoder = OneHotEncoder(columns=["phone_brand", "event_count"]).fit(
        filter_by_split(devices, "train")
    )
    return (
        encoder.cells(devices, keep_empty=True)
        if encoder.is_too_wide
        else encoder.transform(devices)
    )


def one_hot_labels(spark: SparkSession, folder: str, wide: bool = False) -> DataFrame:
    """One-hot encode app label rows in sparse long format, or as one 0/1 column per label if `wide` is set."""
    labels = open_dataset(spark, folder).app_labels.withColumn(
        "label_id", as_category(F.col("label_id"))
    )
    encoder = OneHotEncoder(columns=["label_id"]).fit(labels)
    if wide:
        return encoder.transform(labels)
    width = F.lit(encoder.width).cast("bigint").alias("width")
    return encoder.cells(labels, keep_empty=True).select(
        "app_id", "feature_name", "feature_index", width
    )


ONE_HOT_LABELS_SQL = """
SELECT app_id, feature_name,
       CASE WHEN feature_name IS NOT NULL THEN dense_rank() OVER (ORDER BY feature_name) - 1 END AS feature_index,
       count(DISTINCT feature_name) OVER () AS width
FROM (SELECT app_id, 'label_id=' || label_id AS feature_name FROM app_labels)"""


def one_hot_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of each training and test device's one-hot brand, one-hot model and event count."""
    data = open_dataset(spark, folder)
    devices = _materialize_devices_with_phones(data, event_counts(data, "event_count"))
    return (
        OneHotEncoder(columns=[*PHONE_COLUMNS, "event_count"])
        .fit(filter_by_split(devices, "train"))
        .cells(devices)
    )


ONE_HOT_DEVICES_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE}, {EVENT_COUNTS_CTE},
cells AS (
    SELECT * FROM listed JOIN (
        SELECT device_id, 'phone_brand=' || phone_brand AS feature_name, 1::DOUBLE AS cell FROM phones
        UNION ALL SELECT device_id, 'device_model=' || device_model, 1 FROM phones
        UNION ALL SELECT device_id, 'event_count', counts FROM event_counts) USING (device_id)),
layout AS (
    SELECT feature_name, row_number() OVER (ORDER BY feature_name) - 1 AS feature_index
    FROM (SELECT feature_name FROM cells WHERE split = 'train' UNION SELECT 'event_count'))
SELECT split, device_id, feature_index, feature_name, cell FROM cells JOIN layout USING (feature_name)"""


def count_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Count-encode each device's brand by its training set frequency and its ID by its event log frequency."""
    data = open_dataset(spark, folder)
    devices = _materialize_devices_with_phones(data, event_counts(data, "device_count"))
    brand_encoder = CountEncoder(counted="phone_brand", output="brand_count").fit(
        filter_by_split(devices, "train")
    )
    encoded = brand_encoder.transform(fill_null_column(devices, "device_count", 0))
    return encoded.select("split", "device_id", "brand_count", "device_count")


COUNT_ENCODE_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE}, {EVENT_COUNTS_CTE}
SELECT split, device_id, count(phone_brand) FILTER (split = 'train') OVER (PARTITION BY phone_brand) AS brand_count,
       coalesce(counts, 0) AS device_count
FROM listed LEFT JOIN phones USING (device_id) LEFT JOIN event_counts USING (device_id)"""

_BRANCHES = {
    "phone": ("phone_brand", "device_model"),
    "usage": ("phone_brand", "counts"),
}
_BRANCH_WEIGHTS = {"phone": 4.0, "usage": 1.0}


def feature_union(
    spark: SparkSession,
    folder: str,
    branches: Mapping[str, Sequence[str]] = _BRANCHES,
    weights: Mapping[str, float] = _BRANCH_WEIGHTS,
) -> DataFrame:
    """Assemble each training device's feature vector by concatenating weighted column subsets."""
    data = open_dataset(spark, folder)
    devices = join_feature_blocks(
        data.train_devices.select("device_id"), coded_phones(data), event_counts(data)
    )
    union = FeatureUnion(
        {
            name: FeatureColumnSelector(columns=columns)
            for name, columns in branches.items()
        },
        weights=weights,
    )
    features = (
        Chain({"fill": ConstantImputer(), "union": union})
        .fit(devices)
        .transform(devices)
    )
    return features.select(
        "device_id", feature_array(get_feature_columns(features)).alias("features")
    )


FEATURE_UNION_SQL = f"""WITH {ENCODED_PHONES_CTE}, {EVENT_COUNTS_CTE}
SELECT device_id, [4 * coalesce(phone_brand, -1), 4 * coalesce(device_model, -1),
                   coalesce(phone_brand, -1), coalesce(counts, -1)]::DOUBLE[] AS features
FROM train_devices LEFT JOIN coded_phones USING (device_id) LEFT JOIN event_counts USING (device_id)"""


def stage_chain_fit_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a nested pipeline (impute, then combine encoded phones with event counts) on train and apply it to test."""
    data = open_dataset(spark, folder)
    devices = _materialize_devices_with_phones(data, event_counts(data))
    phone_pipeline = Chain(
        {
            "columns": FeatureColumnSelector(columns=PHONE_COLUMNS),
            "codes": BrandModelEncoder(),
        }
    )
    branches = FeatureUnion(
        {"phone": phone_pipeline, "activity": FeatureColumnSelector(columns=["counts"])}
    )
    model = Chain({"fill": ConstantImputer(), "branches": branches}).fit(
        filter_by_split(devices, "train")
    )
    column_renames = {
        "phone__brand": "brand",
        "phone__model": "model",
        "activity__counts": "counts",
    }
    return model.transform(
        filter_by_split(devices, "test").drop("split")
    ).withColumnsRenamed(column_renames)


STAGE_CHAIN_FIT_TRANSFORM_SQL = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE}, {EVENT_COUNTS_CTE},
named AS (
    SELECT split, device_id, coalesce(phone_brand, '-1') AS brand, brand || coalesce(device_model, '-1') AS model,
           coalesce(counts, -1) AS counts
    FROM listed LEFT JOIN phones USING (device_id) LEFT JOIN event_counts USING (device_id)),
{_ENCODED_CTE}
SELECT device_id, brand, model, counts FROM coded WHERE split = 'test'"""


def custom_transformer(
    spark: SparkSession, folder: str, fold_case: bool = True
) -> DataFrame:
    """Normalize phone brand and model names with a custom transformer, then encode them.

    The transformer's parameter is set by name, as it would be in a grid search.
    """
    devices = _materialize_devices_with_phones(open_dataset(spark, folder))
    pipeline = Chain(
        {"tidy": TextNormaliser(columns=PHONE_COLUMNS), "codes": BrandModelEncoder()}
    )
    configured_pipeline = with_settings(pipeline, {"tidy__fold_case": fold_case})
    return configured_pipeline.fit(filter_by_split(devices, "train")).transform(devices)


CUSTOM_TRANSFORMER_SQL = rf"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE},
named AS (
    SELECT split, device_id, lower(trim(regexp_replace(phone_brand, '[\s\pZ]+', ' ', 'g'))) AS brand,
           brand || lower(trim(regexp_replace(device_model, '[\s\pZ]+', ' ', 'g'))) AS model
    FROM listed LEFT JOIN phones USING (device_id)),
{_ENCODED_CTE}
SELECT * FROM coded"""
