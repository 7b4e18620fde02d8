"""One-vs-rest logistic regression on a single one-hot encoded column of any cardinality.

Each row has at most one active indicator. For a fixed intercept, a category's weight therefore depends only
on that category's class counts, and is solved on the executor that holds them. The outer solver iterates only
over the intercepts, and the weights are never collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.blocks import CachedBlocks, as_list_array, as_matrix, run_solver
from cohortkit.ml.classifier import (
    ClassifierModel,
    ConstantModel,
    count_classes_by_key,
    count_rows_per_class,
)
from cohortkit.ml.linear import logistic_loss, one_vs_rest_terms
from cohortkit.ml.newton import Evaluation, minimize
from cohortkit.ml.shares import LookupModel
from cohortkit.ml.stage import MultiFitEstimator, Setting, get_feature_columns
from cohortkit.runtime.workspace import materialize

_MAX_INNER_STEPS = 100


def _solve_scores(
    counts: np.ndarray, c: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """Solve for the optimal score (weight plus intercept) per category and binary subproblem.

    The equation's inflection point is at score 0, so Newton steps starting there never overshoot.
    """
    scores = np.zeros((len(counts), len(c)))
    for _ in range(_MAX_INNER_STEPS):
        _, gradients, hessians = one_vs_rest_terms(logistic_loss, scores, counts)
        step = (scores - intercepts + c * gradients) / (1 + c * hessians)
        scores -= step
        if np.abs(step).max() < 1e-11:
            break
    return scores


def _evaluate_intercept_objective(
    block: tuple, c: np.ndarray, intercepts: np.ndarray
) -> Evaluation:
    """Return the objective, gradient and Hessian with respect to the intercepts, with every weight at its optimum."""
    has_indicator, counts = block
    scores = np.where(has_indicator, _solve_scores(counts, c, intercepts), intercepts)
    losses, gradients, hessians = (
        c * term for term in one_vs_rest_terms(logistic_loss, scores, counts)
    )
    losses += (scores - intercepts) ** 2 / 2
    hessians = np.where(has_indicator, hessians / (1 + hessians), hessians)
    return (
        losses.sum(axis=0),
        gradients.sum(axis=0)[:, None],
        hessians.sum(axis=0)[:, None, None],
    )


def _fit_intercepts(
    blocks: CachedBlocks, c: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    def evaluate(params: np.ndarray) -> Evaluation:
        return blocks.total(
            partial(_evaluate_intercept_objective, c=c, intercepts=params[:, 0])
        )

    return minimize(evaluate, start=np.log(shares / (1 - shares))[:, None])[:, 0]


def _normalised_sigmoids(scores: np.ndarray, n_classes: int) -> np.ndarray:
    sigmoids = np.exp(-np.logaddexp(0, -scores)).reshape(-1, n_classes)
    return (sigmoids / sigmoids.sum(axis=1, keepdims=True)).reshape(scores.shape)


def _to_block(batch: pa.RecordBatch) -> tuple:
    return batch["key"].is_valid().to_numpy(zero_copy_only=False)[:, None], as_matrix(
        batch["counts"]
    )


class OneHotLogisticClassifier(MultiFitEstimator):
    """`LogisticClassifier` for a DataFrame with a single categorical feature.

    Every category seen in training gets an indicator. Null and unseen values are scored using only the intercepts.
    """

    c = Setting(
        "the weight of the loss against the penalty; smaller values regularise more",
        1.0,
    )

    @classmethod
    def fit_jointly(
        cls, variants: Sequence[Self], df: DataFrame
    ) -> Iterator[tuple[int, ClassifierModel]]:
        feature_cols = get_feature_columns(df)
        if len(feature_cols) != 1:
            raise ValueError(f"need exactly one feature, not {feature_cols}")
        prior_model = ConstantModel.of(count_rows_per_class(df))
        n_classes = len(prior_model.classes)
        if n_classes < 2:
            yield from enumerate([prior_model] * len(variants))
            return

        counts_df = count_classes_by_key(
            df, column(feature_cols[0]), prior_model.classes
        )
        c = np.repeat([float(variant.settings.c) for variant in variants], n_classes)
        priors = np.tile(prior_model.shares, len(variants))
        intercepts = run_solver(
            counts_df, _to_block, partial(_fit_intercepts, c=c, shares=priors)
        )

        @F.arrow_udf("array<double>")
        def predict_proba(counts: pa.Array) -> pa.Array:
            return as_list_array(
                _normalised_sigmoids(
                    _solve_scores(as_matrix(counts), c, intercepts), n_classes
                )
            )

        scored_df = materialize(
            counts_df.dropna(subset="key").select(
                "key", predict_proba("counts").alias("all")
            )
        )
        fallbacks = (
            _normalised_sigmoids(intercepts, n_classes).reshape(-1, n_classes).tolist()
        )
        for index, fallback in enumerate(fallbacks):
            lookup_df = scored_df.select(
                "key",
                F.slice("all", index * n_classes + 1, n_classes).alias("probability"),
            )
            yield index, LookupModel(
                prior_model.classes, feature_cols[0], lookup_df, fallback
            )
