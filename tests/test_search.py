"""Tests for cross-validation folds, log loss and resumable grid search."""

import math

import pytest

from cohortkit.functions.probabilities import log_loss
from cohortkit.ml.compose import Chain
from cohortkit.ml.shares import ClassFrequencyClassifier
from cohortkit.ml.steps import FeatureProbe
from cohortkit.operators.columns import create_small_dataframe
from tests import brute_force

CHAIN = Chain(
    {"probe": FeatureProbe(), "shares": ClassFrequencyClassifier(smoothing=5.0)}
)
GRID = {"shares__by": ["noise", "signal", "code"]}


@pytest.fixture(scope="module")
def table(spark):
    return brute_force.to_dataframe(spark, *brute_force.make_examples(101))


def record_fits(monkeypatch, stage_cls, fail_on=None) -> list:
    """Patch `stage_cls._fit` and return a list that records the settings of each uninterrupted fit."""
    recorded_settings = []
    original_fit = stage_cls._fit

    def recording_fit(stage, dataset):
        if fail_on and stage.settings.by == fail_on:
            raise InterruptedError
        recorded_settings.append(stage.settings)
        return original_fit(stage, dataset)

    monkeypatch.setattr(stage_cls, "_fit", recording_fit)
    return recorded_settings


def test_log_loss_is_finite_and_non_negative(spark):
    rows = [
        ("a", [0.5, 0.5]),
        ("a", [1.0, 0.0]),
        ("b", [1.0, 0.0]),
        ("unknown", [0.5, 0.5]),
        ("a", [0.1, 0.3]),
    ]
    predictions_df = create_small_dataframe(
        spark, rows, "label string, probability array<double>"
    )
    losses, rescaled_losses = zip(
        *predictions_df.select(
            log_loss(["a", "b"]), log_loss(["a", "b"], rescale=True)
        ).collect()
    )
    max_loss = -math.log(1e-15)
    assert losses == pytest.approx([math.log(2), 0, max_loss, max_loss, math.log(10)])
    assert rescaled_losses == pytest.approx(
        [math.log(2), 0, max_loss, max_loss, math.log(4)]
    )
