"""The classifiers against brute-force versions, on one partition and on many."""

import pickle

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression

from cohortkit.jobs import feature_family_ensemble
from cohortkit.ml import blocks
from cohortkit.ml.indicators import IndicatorClassifier
from cohortkit.ml.mllib import MllibClassifier
from cohortkit.ml.one_hot_logistic import OneHotLogisticClassifier
from cohortkit.ml.shares import ClassFrequencyClassifier
from cohortkit.ml.stage import fit_variants, with_settings
from cohortkit.operators.columns import create_small_dataframe
from tests import brute_force
from tests.brute_force import to_dataframe, collect_in_row_order

FEATURES, LABELS = brute_force.make_examples()


@pytest.fixture
def table(spark):
    return to_dataframe(spark, FEATURES, LABELS)


@pytest.fixture(params=["one partition", "many partitions"])
def any_partitioning(request, monkeypatch):
    if request.param == "many partitions":
        monkeypatch.setattr(blocks, "ROWS_PER_TASK", 5)


def fit_all(variants, df) -> list:
    models_by_index = {
        index: model
        for indexes, model in fit_variants(variants, df)
        for index in indexes
    }
    return [models_by_index[index] for index in range(len(variants))]


def compute_holdout_log_loss(spark, model) -> float:
    features, labels = brute_force.make_examples(1_000, seed=1)
    probabilities = collect_in_row_order(
        model.transform(to_dataframe(spark, features[1:], labels[1:]))
    )
    return -np.log(probabilities[labels[1:, None] == np.array(model.classes)]).mean()


def test_one_hot_logistic_regression_matches_dense_fit(spark, any_partitioning):
    values = [None if signal == 3 else f"v{signal}" for signal in FEATURES[:, 0]]
    rows = [
        (f"{n:05d}", label, value)
        for n, (label, value) in enumerate(zip([*LABELS, None], [*values, "unseen"]))
    ]
    df = create_small_dataframe(
        spark, rows, "device_id string, label string, value string"
    )
    dense = np.array(
        [
            [value == category for category in set(values) - {None}]
            for *_, value in rows
        ],
        float,
    )
    c_values = [10.0, 0.1]
    models = fit_all(
        [OneHotLogisticClassifier(c=c) for c in c_values], df.dropna(subset="label")
    )
    for c, model in zip(c_values, models):
        expected = brute_force.rescaled_sigmoids(
            dense, brute_force.one_vs_rest(dense[:-1], LABELS, "logistic", c)
        )
        assert_allclose(collect_in_row_order(model.transform(df)), expected, atol=1e-7)


@pytest.fixture
def pass_sizes(monkeypatch) -> list[int]:
    """Record the serialized size, in bytes, of the result that each solver pass collects to the driver."""
    sizes = []
    original_total = blocks.CachedBlocks.total

    def record_result_size(*args):
        result = original_total(*args)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(blocks.CachedBlocks, "total", record_result_size)
    return sizes


@pytest.fixture
def many_phones(spark):
    device_exprs = [
        "string(id) AS device_id",
        "id AS row_ord",
        "string(pmod(hash(id), 3)) AS label",
    ]
    return spark.range(12_000).selectExpr(
        *device_exprs, "string(id % 9) AS phone_brand", "string(id) AS device_model"
    )


def test_stacked_phone_model_collects_small_aggregates(many_phones, pass_sizes):
    base_estimator = feature_family_ensemble.build_stacked_classifier().settings.parts[
        "phone"
    ]
    with_settings(base_estimator, {"model__n_rounds": 1}).fit(many_phones)
    assert len(pass_sizes) == 3 and max(pass_sizes) < 300_000


def test_phone_feature_selection_collects_small_aggregates(many_phones, pass_sizes):
    phone_branch = (
        feature_family_ensemble.classifier()
        .settings.parts["families"]
        .settings.parts["phone"]
    )
    with_settings(phone_branch, {"select__model__n_rounds": 1}).fit(many_phones)
    assert len(pass_sizes) == 3 and max(pass_sizes) < 300_000


def test_mllib_classifier_accepts_string_labels_and_nested_settings(spark, table):
    softmax = MllibClassifier.of(LogisticRegression(family="multinomial"))
    unregularized, regularized = (
        with_settings(softmax, {"model__regParam": penalty}).fit(table)
        for penalty in (0.0, 1e6)
    )
    prior_loss = compute_holdout_log_loss(spark, ClassFrequencyClassifier().fit(table))
    assert compute_holdout_log_loss(spark, unregularized) < 0.7 * prior_loss
    assert compute_holdout_log_loss(spark, regularized) == pytest.approx(
        prior_loss, abs=1e-3
    )


def test_indicators_unique_to_one_device_have_zero_importance(spark, table):
    rows = [
        (f"{n:05d}", "habit", str(signal))
        for n, signal in enumerate(FEATURES[:, 0])
        if n > 0
    ]
    rows += [(device_id, "private", device_id) for device_id, *_ in rows]
    indicators = create_small_dataframe(
        spark, rows, "device_id string, family string, item string"
    )
    model = IndicatorClassifier(
        indicators=indicators, families=["habit", "private"]
    ).fit(table.filter("row_ord < 160"))
    assert (
        max(model["classifier"].importances[f"private_{index}"] for index in range(3))
        < 1e-9
    )
    probabilities = collect_in_row_order(model.transform(table))
    assert_allclose(probabilities.sum(axis=1), np.ones(len(LABELS)))
    assert (np.array(model.classes)[probabilities.argmax(axis=1)] == LABELS)[
        160:
    ].mean() > 0.6
