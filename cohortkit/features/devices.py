"""Model-ready feature tables with one row per training or test device.

Training and test devices are processed together and distinguished by `split`, so they always share the
same encodings. Age and gender determine the label and are excluded to prevent target leakage.
"""

import itertools
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.features.apps import compute_device_activity
from cohortkit.ml.encoders import OrdinalEncoder
from cohortkit.operators.aggregates import count_by_key, first_per_key
from cohortkit.operators.columns import (
    fill_null_all,
    fill_null_column,
    split_label,
    stack_tables,
)
from cohortkit.operators.joins import append_features
from cohortkit.operators.probes import Probes
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import Dataset

log = logging.getLogger(__name__)

PHONE_COLUMNS = ["phone_brand", "device_model"]
TARGET_LEAKAGE_COLUMNS = ["gender", "age"]


def get_training_devices(data: Dataset) -> DataFrame:
    """Return `device_id`, `label` and `row_ord` for the training devices."""
    return split_label(
        data.train_devices, "device_id", "demo_group", TARGET_LEAKAGE_COLUMNS
    )


def get_all_devices(data: Dataset) -> DataFrame:
    """Union training and test devices, tagged by `split`. A device in both appears twice; test labels are null."""
    return stack_tables(
        {"train": get_training_devices(data), "test": data.test_devices}, "split"
    )


def filter_by_split(devices: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, either 'train' or 'test'."""
    return devices.filter(F.col("split") == split)


def first_phones(data: Dataset) -> DataFrame:
    """Return the brand and model from each device's earliest `device_brands` row."""
    return first_per_key(data.device_brands, "device_id", "row_ord").drop("row_ord")


def build_phone_encoder() -> OrdinalEncoder:
    """Create an ordinal encoder for brand and model that leaves missing values null."""
    return OrdinalEncoder(columns=PHONE_COLUMNS, unknown_code=None)


def coded_phones(data: Dataset) -> DataFrame:
    """Ordinal-encode each device's brand and model, fitting on all devices, including those in neither split."""
    phones = materialize(first_phones(data))
    return build_phone_encoder().fit(phones).transform(phones)


def event_counts(data: Dataset, output_column: str = "counts") -> DataFrame:
    """Count event rows for each device that has events."""
    return count_by_key(data.device_events, "device_id", "event_id", output_column)


def join_feature_blocks(devices: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left-join feature blocks that have one row per device. Unmatched devices get nulls."""
    for block in blocks:
        devices = append_features(devices, block, "device_id")
    return devices


def join_validated_feature_blocks(
    devices: DataFrame, blocks: Mapping[str, DataFrame]
) -> DataFrame:
    """Join named feature blocks in order, materialize once, and log the shapes observed during that write.

    Raises ValueError if a block changes the row count, which means it contains a duplicate `device_id`.
    """
    probes = Probes(devices.sparkSession)
    shapes = [(devices.count(), len(devices.columns))]
    for name, block in blocks.items():
        devices = probes.watch(name, append_features(devices, block, "device_id"))
    materialized = materialize(devices)
    shapes += map(probes.size, blocks)
    for name, (before, after) in zip(blocks, itertools.pairwise(shapes)):
        log.info(
            "block %s: %d rows x %d columns before, %d rows x %d columns after",
            name,
            *before,
            *after,
        )
        if after[0] != before[0]:
            raise ValueError(
                f"block {name} turned {before[0]} rows into {after[0]}; it repeats a device"
            )
    return materialized


def build_device_features(data: Dataset) -> DataFrame:
    """Return each device's encoded brand, model and label, and its event count (null if it has no events)."""
    devices = get_all_devices(data)
    label_encoder = OrdinalEncoder(columns=["label"], unknown_code=None).fit(devices)
    return join_feature_blocks(
        label_encoder.transform(devices), coded_phones(data), event_counts(data)
    )


def add_device_app_features(data: Dataset, devices: DataFrame) -> DataFrame:
    """Add encoded brand and model, `counts` and `appcounts1`. Both counts are null for devices without events."""
    return join_feature_blocks(
        devices, coded_phones(data), compute_device_activity(data)
    )


def build_numeric_features(data: Dataset, devices: DataFrame) -> DataFrame:
    """Apply `add_device_app_features` and fill null features with -1, as required by the models."""
    return fill_null_all(
        add_device_app_features(data, devices), -1, exclude=devices.columns
    )


def build_device_features_incrementally(data: Dataset) -> DataFrame:
    """Join the raw brand and model, then `event_count` (0 without events), validating each join's row count."""
    blocks = {"phone": first_phones(data), "events": event_counts(data, "event_count")}
    return fill_null_column(
        join_validated_feature_blocks(get_all_devices(data), blocks), "event_count", 0
    )
