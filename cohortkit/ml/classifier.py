"""Base classes and shared utilities for classifiers.

A classifier learns to predict the string column `label` from all feature columns. The fitted model
replaces the features with a `probability` array aligned with the model's sorted `classes`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.stage import FittedModel, get_passthrough_columns

MAX_CLASSES = 1_000


def count_rows_per_class(df: DataFrame) -> dict[str, int]:
    """Return the row count for each label, sorted by label."""
    class_counts = dict(df.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"label has more than {MAX_CLASSES} different values; is it really a class?"
        )
    if None in class_counts:
        raise ValueError(f"{class_counts[None]} training rows have no label")
    return dict(sorted(class_counts.items()))


def count_training_rows_per_class(df: DataFrame) -> dict[str, int]:
    """Return `count_rows_per_class(df)`, raising `ValueError` if the training set is empty."""
    class_counts = count_rows_per_class(df)
    if not class_counts:
        raise ValueError("there are no training rows")
    return class_counts


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return F.array(*(column(name).cast("double") for name in feature_cols))


def count_classes_by_key(
    df: DataFrame, key: Column, classes: Sequence[str]
) -> DataFrame:
    """Return one row per distinct `key`, with its per-class row counts in the `counts` array.

    Rows with identical features are interchangeable in training, so these counts are sufficient statistics
    for a solver. For phone features, this aggregates any number of devices to one row per phone model.
    """
    counts = F.array(*(F.count_if(F.col("label") == name) for name in classes))
    return df.groupBy(key.alias("key")).agg(counts.alias("counts"))


@dataclass(eq=False, repr=False)
class ClassifierModel(FittedModel):
    """Base class for fitted classifiers."""

    classes: list[str]

    @staticmethod
    def _scored(
        df: DataFrame, probability: Column, like: DataFrame | None = None
    ) -> DataFrame:
        passthrough_cols = get_passthrough_columns(df if like is None else like)
        return df.select(
            *map(column, passthrough_cols), probability.alias("probability")
        )


@dataclass(eq=False, repr=False)
class ConstantModel(ClassifierModel):
    """Predicts the same probabilities for every row. Also the fallback for single-class or empty training sets."""

    shares: list[float]

    @classmethod
    def of(cls, class_counts: dict[str, int]) -> "ConstantModel":
        """Create a model that predicts the class priors."""
        return cls(
            list(class_counts),
            [count / sum(class_counts.values()) for count in class_counts.values()],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._scored(dataset, F.lit(self.shares).cast("array<double>"))


def explode_by_class(
    df: DataFrame, classes: Sequence[str], array_col: str = "probability"
) -> DataFrame:
    """Explode `array_col` into one row per input row and class, adding `class_index` and `class_name`."""
    other_cols = [column(name) for name in df.columns if name != array_col]
    # With plain posexplode, Spark infers a non-empty filter and inlines the whole model expression into it many times.
    exploded_df = df.filter(F.lit(bool(classes))).select(
        *other_cols, F.posexplode_outer(array_col).alias("class_index", array_col)
    )
    return exploded_df.withColumn(
        "class_name", F.lit(list(classes)).cast("array<string>")[F.col("class_index")]
    )
