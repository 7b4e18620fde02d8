"""End-to-end job tests, from input folder to submission files."""

import functools
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cohortkit import cli, open_dataset
from cohortkit.jobs import category_submission, select_then_logistic
from cohortkit.plans.device_tables import DEVICE_FEATURES_APPS_SQL
from cohortkit.plans.sql_parts import LISTED_DEVICES_CTE, PHONES_CTE
from cohortkit.sources.dataset import write_dataset
from tests import brute_force
from tests.awkward_tables import CLASSES, write_tables
from tests.support import run_sql


def read_device_ids(folder: str, table_name: str) -> list[str]:
    return sorted(
        run_sql(folder, f"SELECT device_id FROM {table_name}")["device_id"].to_pylist()
    )


def compute_class_prior_log_loss(folder: str) -> float:
    class_priors = (
        run_sql(folder, "FROM train_devices")
        .to_pandas()
        .demo_group.value_counts(normalize=True)
    )
    return -(class_priors * np.log(class_priors)).sum()


def assert_valid_submission(
    submission: pd.DataFrame, folder: str, device_table: str
) -> None:
    assert list(submission.columns[:7]) == ["device_id", *CLASSES]
    assert sorted(submission.device_id) == read_device_ids(folder, device_table)
    is_test = submission.device_id.isin(read_device_ids(folder, "test_devices"))
    assert submission.loc[~is_test, CLASSES].isna().all(axis=None)
    assert (submission.loc[is_test, CLASSES] >= 0).all(axis=None)
    assert_allclose(submission.loc[is_test, CLASSES].sum(axis=1), 1)


def test_cli_writes_compressed_submission_from_csv_input(
    spark, small_folder, tmp_path, capsys
):
    write_dataset(
        open_dataset(spark, small_folder),
        str(tmp_path / "in"),
        select_then_logistic.TABLES,
        "csv",
    )
    cli.main(
        [
            "job",
            "select-then-logistic",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    path = Path(capsys.readouterr().out.strip())
    assert re.fullmatch(r"submission_\d{4}-\d\d-\d\d_\d\dHr-\d\dMin", path.name)
    submission = pd.concat(
        pd.read_csv(file, dtype={"device_id": str}) for file in path.glob("*.csv.gz")
    )
    assert_valid_submission(submission, small_folder, "submission_template")

    devices = run_sql(small_folder, DEVICE_FEATURES_APPS_SQL).to_pandas()
    phone_cols = ["phone_brand", "device_model"]
    phone_predictions = devices.merge(submission.dropna())[
        phone_cols + CLASSES
    ].drop_duplicates()
    assert not phone_predictions.duplicated(phone_cols).any()
    labeled_predictions = devices.dropna(subset="label").merge(phone_predictions)
    true_class_probs = labeled_predictions[CLASSES].to_numpy()[
        labeled_predictions[["label"]].to_numpy() == CLASSES
    ]
    assert -np.log(true_class_probs).mean() < compute_class_prior_log_loss(small_folder)


def test_category_job_matches_reference_and_writes_single_file_in_template_order(
    spark, tiny_folder, tmp_path
):
    path = Path(
        category_submission.run(
            spark, tiny_folder, str(tmp_path), single_file=True
        ).submission_path
    )
    assert path.is_file() and re.fullmatch(
        r"submission_\d{4}-\d\d-\d\d_\d\dHr-\d\dMin\.csv", path.name
    )
    submission = pd.read_csv(path, dtype={"device_id": str})
    assert list(submission.device_id) == list(
        pd.read_parquet(f"{tiny_folder}/submission_template.parquet").device_id
    )
    assert_valid_submission(submission, tiny_folder, "submission_template")

    sql = f"""WITH {LISTED_DEVICES_CTE}, {PHONES_CTE} SELECT * FROM listed LEFT JOIN (
        SELECT device_id, 'brand ' || phone_brand AS item FROM phones UNION
        SELECT device_id, 'category ' || category FROM device_events JOIN app_events USING (event_id)
        JOIN app_labels USING (app_id) JOIN label_categories USING (label_id)) USING (device_id)"""
    device_items = run_sql(tiny_folder, sql).to_pandas()
    features = (
        pd.get_dummies(device_items.item, dtype=float)
        .groupby(device_items.device_id)
        .max()
    )
    labels = device_items.groupby("device_id").label.first().dropna()
    predictions = submission.dropna()
    weights = brute_force.one_vs_rest(
        features.loc[labels.index].to_numpy(), labels.to_numpy(), "logistic"
    )
    expected = brute_force.rescaled_sigmoids(
        features.loc[predictions.device_id].to_numpy(), weights
    )
    assert_allclose(predictions[sorted(CLASSES)], expected, atol=1e-4)


def test_trial_option_runs_full_job_on_device_sample(
    spark, tiny_folder, tmp_path, capsys
):
    options = [
        "--input",
        tiny_folder,
        "--output",
        str(tmp_path),
        "--trial",
        "20",
        "--single-file",
    ]
    cli.main(["job", "category-submission", *options])
    submission = pd.read_csv(capsys.readouterr().out.strip(), dtype={"device_id": str})
    assert 15 < len(submission) <= 20 and set(submission.device_id) < set(
        read_device_ids(tiny_folder, "test_devices")
    )
    assert_allclose(submission[CLASSES].sum(axis=1), 1)


def test_job_raises_without_valid_training_devices(spark, tmp_path):
    folder = write_tables(
        tmp_path, train_devices=[("1", "F", 20, "not in the template", 1)]
    )
    with pytest.raises(ValueError, match="no training device"):
        select_then_logistic.run(spark, folder, str(tmp_path / "out"))
