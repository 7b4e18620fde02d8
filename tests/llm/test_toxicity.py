"""Tests for ordinal regression parameter recovery and held-out toxicity scoring. Texts and insults are synthetic."""

import random

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cohortkit.llm.ordinal import (
    SparseRows,
    compute_exceedance_probabilities,
    fit_ordinal,
)
from cohortkit.llm.toxicity import ToxicityModel, ToxicityTrainingConfig, score_toxicity
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

PLAIN = random_text(300, 0).split()
INSULTS = ["blorft", "Snarg!", "grézzle", "wumpish"]
INSULTS_BY_GRADE = {0: 0, 1: 2, 3: 12}
GRADES = [0, 0, 0, 0, 1, 3] * 100


def generate_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    n_insults = INSULTS_BY_GRADE[GRADES[doc_id]]
    return " ".join(
        rng.choices(PLAIN, k=rng.randint(50, 90)) + rng.choices(INSULTS, k=n_insults)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(doc_id, generate_text(doc_id)) for doc_id in range(len(GRADES))]
        + [(900, None)],
    )


def create_labels_df(spark, rows: list[tuple]):
    return documents(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_cases = [(None, 3), (401, None), (900, 3), (901, 3), (0, 0), (5, 0)]
    return ToxicityModel.fit(
        docs, create_labels_df(spark, [*enumerate(GRADES[:400]), *edge_cases])
    )


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    dense = rng.normal(size=(40_000, 3)) * (rng.random((40_000, 3)) < 0.6)
    levels = (
        rng.random((40_000, 1))
        < compute_exceedance_probabilities(dense @ weights, thresholds)
    ).sum(axis=1)
    fitted_params = fit_ordinal(
        SparseRows(dense.shape, *np.nonzero(dense), dense[dense != 0]), levels, l2=0.01
    )
    assert_allclose(np.concatenate(fitted_params), [*weights, *thresholds], atol=0.05)


def test_predicts_grades_of_held_out_documents(docs, model):
    predictions = score_toxicity(
        docs.where("doc_id BETWEEN 402 AND 599"), model
    ).toPandas()
    expected = np.array(GRADES)[predictions.doc_id]
    assert list(model.grades) == [0, 1, 3] and model.thresholds[0] < model.thresholds[1]
    assert (predictions.grade == expected).all() and (
        predictions.toxic == (expected > 0)
    ).all()
    assert np.abs(predictions.severity - expected).mean() < 0.1


def test_binary_labels_are_split_into_grades_by_density(spark, docs):
    labels_df = create_labels_df(
        spark, [(doc_id, min(grade, 1)) for doc_id, grade in enumerate(GRADES[:400])]
    )
    model = ToxicityModel.fit(
        docs,
        labels_df,
        split_toxic_into=2,
        training=ToxicityTrainingConfig(max_documents=300),
    )
    predictions = score_toxicity(
        docs.where("doc_id BETWEEN 400 AND 599"), model
    ).toPandas()
    assert (
        predictions.grade == np.minimum(np.array(GRADES)[predictions.doc_id], 2)
    ).mean() > 0.95


def test_scores_all_edge_case_rows(spark, model):
    long_text = " ".join(PLAIN * 300 + INSULTS * 5000)
    rows = [
        (None, None),
        (1, ""),
        (2, "12 !"),
        (3, "BLORFT"),
        (3, "BLORFT"),
        (4, long_text),
    ]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model).select("doc_id", "grade")
    )
    assert actual == [(None, 0), (1, 0), (2, 0), (3, 3), (3, 3), (4, 3)]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], (False, 0.0, 0, 0.0)), ([(4, 2)], (True, 2.0, 2, 1.0))],
)
def test_fits_constant_model_with_fewer_than_two_grades(spark, docs, labels, expected):
    model = ToxicityModel.fit(docs, create_labels_df(spark, labels))
    assert collect_sorted_rows(
        score_toxicity(docs, model).drop("doc_id").distinct()
    ) == [expected]
