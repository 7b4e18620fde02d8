"""Logistic regression on encoded phone features selected by two classifiers, with a gzipped submission."""

from pyspark.sql import SparkSession

from cohortkit.features.devices import (
    PHONE_COLUMNS,
    coded_phones,
    filter_by_split,
    get_all_devices,
    join_validated_feature_blocks,
)
from cohortkit.jobs.common import JobResult, deliver, training_rows
from cohortkit.ml.compose import Chain, FeatureUnion
from cohortkit.ml.forest import ForestClassifier
from cohortkit.ml.linear import LogisticClassifier, SupportVectorClassifier
from cohortkit.ml.selection import SelectByImportance
from cohortkit.ml.steps import ConstantImputer, FeatureColumnSelector, FeatureProbe
from cohortkit.sources.dataset import load_dataset
from cohortkit.sources.schemas import DEVICE_LISTS, TEMPLATE
from cohortkit.sources.submissions import submission_from_template

TABLES = (*DEVICE_LISTS, "device_brands", TEMPLATE)


def classifier() -> Chain:
    """Build the pipeline. Brand is included twice, and the selector outputs are concatenated without deduplication."""
    features = {
        "phone": FeatureColumnSelector(columns=PHONE_COLUMNS),
        "brand": FeatureColumnSelector(columns=["phone_brand"]),
    }
    selectors = {
        "svc": SelectByImportance.of(SupportVectorClassifier(c=1.0)),
        "forest": SelectByImportance.of(ForestClassifier(n_trees=10)),
    }
    return Chain(
        {
            "fill": ConstantImputer(),
            "features": FeatureUnion(features),
            "probe": FeatureProbe(title="entering the selectors"),
            "selectors": FeatureUnion(selectors),
            "logistic": LogisticClassifier(c=1.0),
        }
    )


def run(spark: SparkSession, input_folder: str, output_folder: str) -> JobResult:
    """Fit once and write one row per template device."""
    data = load_dataset(spark, input_folder, TABLES)
    template = data.submission_template
    devices = join_validated_feature_blocks(
        get_all_devices(data), {"phone": coded_phones(data)}
    )
    model = classifier().fit(training_rows(devices, template))
    predictions = model.transform(filter_by_split(devices, "test"))
    return deliver(
        submission_from_template(predictions, model.classes, template),
        output_folder,
        model,
        compression="gzip",
    )
