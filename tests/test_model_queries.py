"""Tests for model queries: compare with a reference fit if the optimum is unique, otherwise check held-out metrics."""

import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cohortkit.features.devices import PHONE_COLUMNS
from cohortkit.plans import incremental, models
from cohortkit.plans.sql_parts import ENCODED_PHONES_CTE, FOLDS_CTE
from tests import brute_force
from tests.support import run_sql

KNOWN_DEVICES_SQL = f"""WITH {FOLDS_CTE}, {ENCODED_PHONES_CTE}
SELECT device_id, demo_group, fold, coalesce(phone_brand, -1) AS phone_brand,
       coalesce(device_model, -1) AS device_model, row_ord IS NOT NULL AS is_test
FROM folds FULL JOIN coded_phones USING (device_id) FULL JOIN test_devices USING (device_id)"""


def load_known_devices(folder: str) -> pd.DataFrame:
    return (
        run_sql(folder, KNOWN_DEVICES_SQL)
        .to_pandas()
        .set_index("device_id")
        .sort_index()
    )


def codes(devices: pd.DataFrame) -> np.ndarray:
    return devices[PHONE_COLUMNS].to_numpy(float)


def fit_reference_model(devices: pd.DataFrame, loss: str) -> np.ndarray:
    train = devices.dropna(subset="demo_group")
    return brute_force.one_vs_rest(codes(train), train.demo_group.to_numpy(), loss)


def pivot_by_device(
    result: pd.DataFrame, value_col: str = "probability"
) -> pd.DataFrame:
    return result.pivot(index="device_id", columns="class_name", values=value_col)


def compute_mean_log_loss(
    probabilities: np.ndarray, classes: list[str], labels: pd.Series
) -> float:
    true_class_probs = (
        probabilities * (labels.to_numpy()[:, None] == np.array(classes))
    ).sum(axis=1)
    return -np.log(np.maximum(true_class_probs, 1e-15)).mean()


def test_logistic_out_of_fold_predictions_match_reference(spark, any_folder):
    devices = load_known_devices(any_folder)
    result = models.logistic_regression(spark, any_folder).toPandas()
    for fold in (0, 1):
        train = devices[devices.fold == 1 - fold]
        held_out = devices[devices.fold == fold]
        expected = brute_force.rescaled_sigmoids(
            codes(held_out), fit_reference_model(train, "logistic")
        )
        probabilities = pivot_by_device(result[result.fold == fold])
        train_classes = sorted(set(train.demo_group))
        assert_allclose(probabilities[train_classes], expected, atol=1e-7)
        assert (probabilities.drop(columns=train_classes) == 0).all(axis=None)


def test_linear_svc_scores_and_predictions_match_reference(spark, awkward_folder):
    devices = load_known_devices(awkward_folder)
    result = models.linear_svc_ovr(spark, awkward_folder).toPandas()
    expected = brute_force.linear_scores(
        codes(devices[devices.is_test]), fit_reference_model(devices, "squared hinge")
    )
    assert_allclose(pivot_by_device(result, "score"), expected, atol=1e-6)
    assert (
        pivot_by_device(result, "predicted")
        == (expected == expected.max(axis=1, keepdims=True))
    ).all(axis=None)


def test_saved_model_batch_and_streaming_scores_match(spark, awkward_folder):
    devices = load_known_devices(awkward_folder)
    expected = brute_force.rescaled_sigmoids(
        codes(devices), fit_reference_model(devices, "logistic")
    )
    batch_scores = models.predict_proba(spark, awkward_folder).toPandas()
    assert_allclose(pivot_by_device(batch_scores), expected, atol=1e-7)
    assert (pivot_by_device(batch_scores, "class_index") == [0, 1, 2, 3]).all(axis=None)
    stream_scores = incremental.stream_score_devices(spark, awkward_folder).toPandas()
    assert_allclose(
        pivot_by_device(stream_scores), expected[devices.is_test], atol=1e-7
    )


def test_grid_search_scores_match_dense_one_hot_fits(spark, any_folder):
    train = load_known_devices(any_folder).dropna(subset="demo_group")

    def compute_loss(
        train_df: pd.DataFrame, eval_df: pd.DataFrame, feature: str, c: float
    ) -> float:
        categories = sorted(set(train_df[feature]) - {-1})
        x_train, x_eval = (
            (df[[feature]].to_numpy() == categories).astype(float)
            for df in (train_df, eval_df)
        )
        weights = brute_force.one_vs_rest(
            x_train, train_df.demo_group.to_numpy(), "logistic", c
        )
        classes = sorted(set(train_df.demo_group))
        return compute_mean_log_loss(
            brute_force.rescaled_sigmoids(x_eval, weights), classes, eval_df.demo_group
        )

    folds = [train[train.fold == fold_index] for fold_index in (0, 1)]
    result = models.grid_search_cv(spark, any_folder).collect()
    assert len(result) == 6
    for row in result:
        losses = [
            compute_loss(*split, row.feature, row.c) for split in (folds[::-1], folds)
        ]
        assert row.cv_log_loss == pytest.approx(
            np.average(losses, weights=[len(fold) for fold in folds])
        )
        assert row.is_best == (
            row.cv_log_loss == min(candidate.cv_log_loss for candidate in result)
        )
        assert row.refit_log_loss == (
            pytest.approx(compute_loss(train, train, row.feature, row.c))
            if row.is_best
            else None
        )


@pytest.mark.parametrize(
    ("query", "loss_ratio"),
    [
        (models.random_forest, None),
        (models.gradient_boosting, 1),
        (models.stacked_ensemble, 1),
        (models.app_bag_classifier, 0.85),
    ],
)
def test_held_out_predictions_outperform_class_prior_baseline(
    spark, small_folder, query, loss_ratio
):
    train = load_known_devices(small_folder).dropna(subset="demo_group")
    class_priors = train.demo_group.value_counts(normalize=True)
    result = query(spark, small_folder).toPandas()
    probabilities = pivot_by_device(result)
    assert list(pivot_by_device(result, "fold").max(axis=1)) == list(train.fold)
    assert result.probability.between(0, 1).all()
    assert_allclose(probabilities.sum(axis=1), 1)
    assert (
        probabilities.idxmax(axis=1) == train.demo_group
    ).mean() > 1.3 * class_priors.max()
    if loss_ratio:
        loss = compute_mean_log_loss(
            probabilities.to_numpy(), list(probabilities.columns), train.demo_group
        )
        assert loss < loss_ratio * -(class_priors * np.log(class_priors)).sum()


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest,
        models.gradient_boosting,
        models.stacked_ensemble,
        models.app_bag_classifier,
    ],
)
def test_edge_case_devices_are_scored_and_unseen_classes_have_zero_probability(
    spark, awkward_folder, query
):
    result = query(spark, awkward_folder).toPandas()
    assert pivot_by_device(result).shape == (11, 4)
    assert_allclose(pivot_by_device(result).sum(axis=1), 1)
    assert (pivot_by_device(result[result.fold == 0])[["M_27_35", "f_36_up"]] == 0).all(
        axis=None
    )


def test_adding_feature_families_reduces_log_loss(spark, small_folder):
    result = (
        models.feature_family_comparison(spark, small_folder)
        .toPandas()
        .set_index("feature_set")
    )
    assert list(result.n_devices) == [2_000] * 4
    assert (
        result.cv_log_loss["phone_events_labels"]
        < result.cv_log_loss["phone"]
        < result.cv_log_loss["none"]
    )


def test_every_feature_set_includes_devices_without_phone_or_events(
    spark, awkward_folder
):
    result = (
        models.feature_family_comparison(spark, awkward_folder)
        .toPandas()
        .set_index("feature_set")
    )
    baselines = (
        run_sql(awkward_folder, models.BRAND_MODEL_BASELINES_SQL)
        .to_pandas()
        .set_index("baseline")
    )
    assert list(result.n_devices) == [11] * 4 and np.isfinite(result.cv_log_loss).all()
    assert result.cv_log_loss["none"] == pytest.approx(baselines.log_loss["prior"])


def test_best_model_report_includes_best_hyperparameters(spark, small_folder):
    report = models.best_model_report(spark, small_folder).collect()
    baselines = (
        run_sql(small_folder, models.BRAND_MODEL_BASELINES_SQL)
        .to_pandas()
        .set_index("baseline")
    )
    [best] = [row for row in report if row.is_best]
    assert len(report) == 6 and best.log_loss == min(row.log_loss for row in report)
    assert (
        json.loads(best.params).items()
        >= {"shares__smoothing": 10.0, "shares__by": "phone_brand"}.items()
    )
    assert best.log_loss == pytest.approx(baselines.log_loss["brand"], abs=0.01)
