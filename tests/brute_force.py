"""Naive NumPy reference implementations of the models, using one row per example."""

import numpy as np

from cohortkit.operators.columns import create_small_dataframe


def make_examples(n_rows: int = 240, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate unscaled features (signal, large category code, constant, noise with an outlier) for 3 noisy classes."""
    rng = np.random.default_rng(seed)
    classes = rng.choice(3, n_rows, p=[0.5, 0.3, 0.2])
    signal = 4 * classes + rng.integers(-4, 5, n_rows)
    code = rng.integers(-1, 40, n_rows) * 25
    features = np.column_stack(
        [signal, code, np.full(n_rows, 7), rng.poisson(3, n_rows)]
    )
    features[0, 3] = 5_000
    return features.astype(float), np.array(["B", "a", "é"])[classes]


def to_dataframe(spark, features: np.ndarray, labels: np.ndarray):
    rows = [
        (f"{n:05d}", n, label, *row)
        for n, (label, row) in enumerate(zip(labels.tolist(), features.tolist()))
    ]
    fields = [
        f"{name} double"
        for name in ("signal", "code", "constant", "noise")[: features.shape[1]]
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(["device_id string, row_ord bigint, label string", *fields]),
    )


def collect_in_row_order(scored_df, column: str = "probability") -> np.ndarray:
    return np.array([row[column] for row in scored_df.orderBy("device_id").collect()])


def one_vs_rest(
    features: np.ndarray, labels: np.ndarray, loss: str, c: float = 1.0
) -> np.ndarray:
    """Fit weights and an intercept for each class, in sorted class order, using damped Newton iterations."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [1e-12])
    coefficients = []
    for class_name in sorted(set(labels)):
        signs = np.where(labels == class_name, 1.0, -1.0)
        w = np.zeros(design.shape[1])
        for _ in range(80):
            margins = signs * (design @ w)
            if loss == "logistic":
                error_prob = (1 - np.tanh(margins / 2)) / 2
                loss_grad = -error_prob
                loss_hess = error_prob * (1 - error_prob)
            else:
                loss_grad = -2 * np.maximum(0, 1 - margins)
                loss_hess = 2.0 * (margins < 1)
            gradient = c * design.T @ (signs * loss_grad) + penalty @ w
            w -= 0.5 * np.linalg.solve(
                c * (design.T * loss_hess) @ design + penalty, gradient
            )
        assert np.abs(gradient).max() < 1e-5
        coefficients.append(w)
    return np.array(coefficients)


def linear_scores(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return features @ coefficients[:, :-1].T + coefficients[:, -1]


def rescaled_sigmoids(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    sigmoids = np.exp(-np.logaddexp(0, -linear_scores(features, coefficients)))
    return sigmoids / sigmoids.sum(axis=1, keepdims=True)


def _leaves(
    features: np.ndarray,
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    min_leaf: int,
) -> list:
    """Fit a regression tree by exhaustive split search and return the row indices in each leaf."""

    def squared_error(indices: np.ndarray) -> float:
        return residuals[indices].var() * len(indices)

    splits = [
        (rows[x <= threshold], rows[x > threshold])
        for x in features[rows].T
        for threshold in np.unique(x)
    ]
    splits = [split for split in splits if min(map(len, split)) >= min_leaf]
    if depth == 0 or not splits:
        return [rows]
    best_split = min(
        splits, key=lambda split: squared_error(split[0]) + squared_error(split[1])
    )
    return [
        leaf
        for child in best_split
        for leaf in _leaves(features, residuals, child, depth - 1, min_leaf)
    ]


def boosted_probabilities(
    features: np.ndarray,
    labels: np.ndarray,
    n_rounds: int,
    learning_rate: float,
    depth: int,
    min_leaf: int,
) -> np.ndarray:
    """Fit standard multiclass gradient boosting and return class probabilities for the training rows."""
    one_hot = (labels[:, None] == np.array(sorted(set(labels)))).astype(float)
    n_classes = one_hot.shape[1]
    scores = np.tile(np.log(one_hot.mean(axis=0)), (len(labels), 1))
    for _ in range(n_rounds):
        probabilities = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        for class_index, residuals in enumerate((one_hot - probabilities).T):
            for leaf in _leaves(
                features, residuals, np.arange(len(labels)), depth, min_leaf
            ):
                abs_residuals = np.abs(residuals[leaf])
                leaf_value = (
                    residuals[leaf].sum() / (abs_residuals * (1 - abs_residuals)).sum()
                )
                scores[leaf, class_index] += (
                    learning_rate * (n_classes - 1) / n_classes * leaf_value
                )
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return PCA sample variances and components (as rows), each signed so its largest-magnitude entry is positive."""
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    return singular_values**2 / (len(matrix) - 1), axes * np.array(signs)[:, None]
