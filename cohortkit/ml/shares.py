"""Class frequency classifier, used as the baseline for all other models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.classifier import (
    ClassifierModel,
    ConstantModel,
    count_classes_by_key,
    count_rows_per_class,
)
from cohortkit.ml.stage import BaseEstimator, Setting
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime.workspace import materialize


@dataclass(eq=False, repr=False)
class LookupModel(ClassifierModel):
    """Looks up class probabilities by one column in a DataFrame, with a fallback for unmatched values."""

    by: str
    probabilities: DataFrame
    fallback: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            dataset, self.probabilities.toDF(self.by, "_known"), self.by
        )
        return self._scored(
            joined_df, F.coalesce("_known", F.lit(self.fallback)), like=dataset
        )


class ClassFrequencyClassifier(BaseEstimator):
    """Predicts the class distribution of the training rows with the same value in the `by` column.

    Null and unseen values fall back to the class priors of the full training set.
    """

    by = Setting(
        "the column to group by; None gives every row the overall shares", None
    )
    smoothing = Setting(
        "the number of imagined rows with the overall shares that join each group", 0.0
    )

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        by = self.settings.by
        smoothing = self.settings.smoothing
        prior = ConstantModel.of(count_rows_per_class(dataset))
        if by is None or len(prior.classes) < 2:
            return prior
        counts_df = count_classes_by_key(
            dataset.filter(column(by).isNotNull()), column(by), prior.classes
        )
        smoothed = [
            F.col("counts")[index] + smoothing * prob
            for index, prob in enumerate(prior.shares)
        ]
        totals_df = counts_df.withColumn(
            "size", F.expr("aggregate(counts, 0L, (so_far, rows) -> so_far + rows)")
        )
        probs_df = totals_df.select(
            "key",
            F.array(*(n / (F.col("size") + smoothing) for n in smoothed)).alias(
                "shares"
            ),
        )
        return LookupModel(prior.classes, by, materialize(probs_df), prior.shares)
