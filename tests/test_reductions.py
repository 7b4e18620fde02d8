"""Tests for PCA and feature selection against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cohortkit.ml import blocks
from cohortkit.plans import reductions
from cohortkit.plans.app_usage import DEVICE_LABEL_BAG_SQL
from cohortkit.plans.device_tables import DEVICE_FEATURES_APPS_SQL
from tests import brute_force
from tests.support import run_sql

FEATURES, LABELS = brute_force.make_examples()
DEVICE_FEATURES = ["phone_brand", "device_model", "counts", "appcounts1"]


def load_device_features(data_dir: str) -> pd.DataFrame:
    devices_pdf = run_sql(data_dir, DEVICE_FEATURES_APPS_SQL).to_pandas()
    return (
        devices_pdf.fillna(dict.fromkeys(DEVICE_FEATURES, -1))
        .set_index(["split", "device_id"])
        .sort_index()
    )


def assert_leading_components(
    components_df, matrix: np.ndarray, k: int, tolerance: float
) -> None:
    components_pdf = components_df.toPandas()
    loadings = components_pdf.pivot(
        index="component", columns=components_df.columns[1], values="loading"
    ).to_numpy()
    variances, axes = brute_force.principal_axes(matrix)
    assert_allclose(
        components_pdf.groupby("component")["variance"].first(),
        variances[:k],
        rtol=tolerance,
        atol=1e-12,
    )
    assert_allclose(loadings, axes[:k], atol=tolerance)


def test_pca_projects_both_splits_onto_training_components(spark, any_folder):
    devices_pdf = load_device_features(any_folder)[DEVICE_FEATURES]
    train_matrix = devices_pdf.loc["train"].to_numpy()
    expected = (
        devices_pdf.to_numpy() - train_matrix.mean(axis=0)
    ) @ brute_force.principal_axes(train_matrix)[1].T
    projected_pdf = (
        reductions.pca(spark, any_folder)
        .toPandas()
        .set_index(["split", "device_id"])
        .sort_index()
    )
    assert_allclose(projected_pdf, expected, atol=1e-6)


def test_label_bag_pca_matches_dense_pca(spark, any_folder):
    device_labels_pdf = run_sql(any_folder, DEVICE_LABEL_BAG_SQL).to_pandas()
    matrix = pd.crosstab(
        device_labels_pdf.device_id, device_labels_pdf.label_id
    ).to_numpy(float)
    assert_leading_components(
        reductions.label_bag_pca(spark, any_folder), matrix, k=10, tolerance=1e-7
    )


def test_tree_importances_sum_to_one_and_determine_selection(spark, any_folder):
    importances_pdf = reductions.select_by_importance(spark, any_folder).toPandas()
    assert list(importances_pdf.feature) == DEVICE_FEATURES * 2
    assert_allclose(
        importances_pdf.groupby("model").importance.sum()[["boosting", "forest"]], 1
    )
    assert list(importances_pdf.selected) == list(importances_pdf.importance >= 0.25)


def test_coefficient_importances_match_reference_solution(spark, any_folder):
    train_pdf = load_device_features(any_folder).loc["train"]
    coefficients = brute_force.one_vs_rest(
        train_pdf[DEVICE_FEATURES].to_numpy(),
        train_pdf.label.to_numpy(),
        "squared hinge",
    )
    expected = np.abs(coefficients[:, :-1]).sum(axis=0)
    importances_pdf = reductions.select_by_coefficient(spark, any_folder).toPandas()
    assert_allclose(importances_pdf.importance, expected, rtol=1e-6)
    assert list(importances_pdf.selected) == list(expected >= expected.mean())
