"""Gradient boosting on encoded brand and model only, tuned by grid search over six candidates."""

from pyspark.sql import SparkSession

from cohortkit.features.devices import (
    first_phones,
    filter_by_split,
    get_all_devices,
    join_validated_feature_blocks,
)
from cohortkit.jobs.common import JobResult, deliver, training_rows, tune
from cohortkit.ml.boosting import BoostingClassifier
from cohortkit.ml.compose import Chain
from cohortkit.ml.encoders import BrandModelEncoder
from cohortkit.sources.dataset import load_dataset
from cohortkit.sources.schemas import DEVICE_LISTS, TEMPLATE
from cohortkit.sources.submissions import submission_frame

TABLES = (*DEVICE_LISTS, "device_brands", TEMPLATE)

# Hyperparameter candidates for the grid search.
PARAM_GRID = {
    "boosting__learning_rate": [0.0001, 0.001],
    "boosting__min_leaf": [64, 96, 128],
}


def classifier() -> Chain:
    """Build the pipeline. It includes the encoder, so each fit learns the encoding from its own training rows."""
    return Chain(
        {
            "codes": BrandModelEncoder(),
            "boosting": BoostingClassifier(n_rounds=100, depth=3),
        }
    )


def run(
    spark: SparkSession, input_folder: str, output_folder: str, grid: dict = PARAM_GRID
) -> JobResult:
    """Run the grid search, refit the best candidate and write one row per test device."""
    data = load_dataset(spark, input_folder, TABLES)
    template = data.submission_template
    devices = join_validated_feature_blocks(
        get_all_devices(data), {"phone": first_phones(data)}
    )
    search = tune(classifier(), grid, training_rows(devices, template), output_folder)
    predictions = search.model.transform(filter_by_split(devices, "test"))
    return deliver(
        submission_frame(predictions, search.model.classes, template),
        output_folder,
        search.model,
        search,
    )
