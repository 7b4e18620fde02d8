"""Logistic regression on features selected by one model per feature family (phone and activity)."""

from pyspark.sql import SparkSession

from cohortkit.features.devices import (
    PHONE_COLUMNS,
    build_device_features_incrementally,
    filter_by_split,
)
from cohortkit.jobs.common import JobResult, deliver, training_rows, tune
from cohortkit.ml.boosting import BoostingClassifier
from cohortkit.ml.compose import Chain, FeatureUnion
from cohortkit.ml.encoders import BrandModelEncoder
from cohortkit.ml.forest import ForestClassifier
from cohortkit.ml.linear import LogisticClassifier
from cohortkit.ml.selection import SelectByImportance
from cohortkit.ml.stacking import StackedClassifier
from cohortkit.ml.stage import Stage
from cohortkit.ml.steps import FeatureColumnSelector, FeatureProbe
from cohortkit.sources.dataset import load_dataset
from cohortkit.sources.schemas import DEVICE_LISTS, TEMPLATE
from cohortkit.sources.submissions import submission_frame

TABLES = (*DEVICE_LISTS, "device_brands", "device_events", TEMPLATE)

# Boosting hyperparameters for the phone family. They are also the only grid search candidate.
PHONE_BOOSTING_PARAMS = {"learning_rate": 0.01, "n_rounds": 100, "min_leaf": 64}
PARAM_GRID = {
    f"families__phone__select__model__{name}": [value]
    for name, value in PHONE_BOOSTING_PARAMS.items()
}


def _build_family_stages() -> dict[str, tuple[dict[str, Stage], Stage]]:
    """Build the preprocessing steps and the model for each feature family."""
    phone_steps = {
        "columns": FeatureColumnSelector(columns=PHONE_COLUMNS),
        "codes": BrandModelEncoder(),
    }
    return {
        "phone": (phone_steps, BoostingClassifier(**PHONE_BOOSTING_PARAMS)),
        "activity": (
            {"columns": FeatureColumnSelector(columns=["event_count"])},
            ForestClassifier(n_trees=10),
        ),
    }


def classifier() -> Chain:
    """Build a pipeline that selects each family's features by importance and fits a logistic regression on them."""
    branches = {
        name: Chain(
            {
                **steps,
                "input": FeatureProbe(title=f"{name} branch input"),
                "select": SelectByImportance.of(model),
                "output": FeatureProbe(title=f"{name} branch output"),
            }
        )
        for name, (steps, model) in _build_family_stages().items()
    }
    families = FeatureUnion(branches, weights=dict.fromkeys(branches, 1.0))
    return Chain({"families": families, "logistic": LogisticClassifier(c=1.0)})


def build_stacked_classifier() -> StackedClassifier:
    """Build the stacking variant, which fits the logistic regression on each family's predicted probabilities."""
    base_estimators = {
        name: Chain({**steps, "model": model})
        for name, (steps, model) in _build_family_stages().items()
    }
    return StackedClassifier({**base_estimators, "logistic": LogisticClassifier(c=1.0)})


def run(
    spark: SparkSession, input_folder: str, output_folder: str, grid: dict = PARAM_GRID
) -> JobResult:
    """Cross-validate, refit and write one row per test device."""
    data = load_dataset(spark, input_folder, TABLES)
    template = data.submission_template
    devices = build_device_features_incrementally(data)
    search = tune(classifier(), grid, training_rows(devices, template), output_folder)
    predictions = search.model.transform(filter_by_split(devices, "test"))
    return deliver(
        submission_frame(predictions, search.model.classes, template),
        output_folder,
        search.model,
        search,
    )
