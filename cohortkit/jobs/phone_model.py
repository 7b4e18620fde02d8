"""Logistic regression on encoded phone features, bundled with its encoder for repeated scoring."""

from pyspark.sql import DataFrame

from cohortkit.features.devices import build_phone_encoder, join_feature_blocks
from cohortkit.ml.classifier import explode_by_class
from cohortkit.ml.compose import Chain, ChainModel
from cohortkit.ml.linear import LogisticClassifier
from cohortkit.ml.steps import ConstantImputer
from cohortkit.runtime.workspace import materialize


def train(
    labeled_devices: DataFrame, phones: DataFrame, *feature_blocks: DataFrame
) -> ChainModel:
    """Fit the encoder on all `phones` (one row per device) and the classifier on the labeled devices.

    `feature_blocks` add numeric features. Without labeled devices, the model has no classes and scoring returns no rows.
    """
    encoder = build_phone_encoder().fit(phones)
    classifier = Chain(
        {"fill": ConstantImputer(), "logistic": LogisticClassifier(c=1.0)}
    )
    train_df = materialize(
        join_feature_blocks(labeled_devices, encoder.transform(phones), *feature_blocks)
    )
    return ChainModel({"codes": encoder, "classifier": classifier.fit(train_df)})


def score_devices(
    model: ChainModel, devices: DataFrame, phones: DataFrame
) -> DataFrame:
    """Score devices without refitting. Return one row per device and class, in sorted class order."""
    encoded_phones = model["codes"].transform(phones)
    predictions = model["classifier"].transform(
        join_feature_blocks(devices.select("device_id"), encoded_phones)
    )
    return explode_by_class(predictions, model.classes).select(
        "device_id", "class_name", "class_index", "probability"
    )
