"""One-vs-rest logistic regression on sparse multi-hot features."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.classifier import ClassifierModel, ConstantModel, count_rows_per_class
from cohortkit.ml.linear import LogisticModel
from cohortkit.ml.mllib import drop_training_summary
from cohortkit.ml.stage import (
    BaseEstimator,
    Setting,
    get_passthrough_columns,
    get_feature_columns,
)
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.workspace import materialize

# Cap the vocabulary size because every task needs the full weight vector.
MAX_INDICATORS = 2_000_000


def _to_indicator_bag(df: DataFrame) -> DataFrame:
    """Replace the string or string-array features with a sorted array of distinct `column=value` indicators."""

    def build_indicators(name: str) -> Column:
        values = (
            column(name)
            if dict(df.dtypes)[name].startswith("array")
            else F.array(column(name))
        )
        return F.transform(
            F.coalesce(values, F.array()),
            lambda value: F.concat(F.lit(f"{name}="), value),
        )

    # MLlib requires at least one feature, so add a constant one. Its fitted weight is 0.
    indicator_names = F.concat(
        F.array(F.lit("")), *map(build_indicators, get_feature_columns(df))
    )
    bag = F.sort_array(F.array_distinct(F.array_compact(indicator_names)))
    return df.select(*map(column, get_passthrough_columns(df)), bag.alias("bag"))


@dataclass(eq=False, repr=False)
class BagLogisticModel(ClassifierModel):
    """The training vocabulary and one binary model per class, with sigmoid outputs normalised to sum to 1."""

    vocabulary: CountVectorizerModel
    per_class: list[LogisticRegressionModel]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.vocabulary.transform(_to_indicator_bag(dataset))
        score_cols = [f"score_{index}" for index in range(len(self.classes))]
        for name, model in zip(score_cols, self.per_class):
            df = (
                model.transform(df)
                .withColumn(name, vector_to_array(F.col("raw"))[1])
                .drop("raw")
            )
        return LogisticModel(
            self.classes, score_cols, np.eye(len(score_cols)), np.zeros(len(score_cols))
        ).transform(df)


class BagLogisticClassifier(BaseEstimator):
    """`LogisticClassifier` on the multi-hot encoding of string or string-array features.

    Null and unseen values are ignored. Duplicate rows become one weighted row, and MLlib fits the classes concurrently.
    """

    c = Setting(
        "the weight of the loss against the penalty; smaller values regularise more",
        1.0,
    )

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        class_counts = count_rows_per_class(dataset)
        if len(class_counts) < 2:
            return ConstantModel.of(class_counts)
        weighted_df = materialize(
            _to_indicator_bag(dataset).groupBy("bag", "label").count()
        )
        vectorizer = CountVectorizer(
            inputCol="bag", outputCol="features", vocabSize=MAX_INDICATORS + 1
        ).fit(weighted_df)
        vectors_df = vectorizer.transform(weighted_df)
        if (
            vectors_df.schema["features"].metadata["ml_attr"]["num_attrs"]
            > MAX_INDICATORS
        ):
            raise ValueError(
                f"the features have more than {MAX_INDICATORS} different values"
            )

        def fit_class(class_name: str) -> LogisticRegressionModel:
            regression = LogisticRegression(
                weightCol="count",
                rawPredictionCol="raw",
                regParam=1 / (self.settings.c * sum(class_counts.values())),
                standardization=False,
                tol=1e-10,
                maxIter=10_000,
            )
            model = regression.fit(
                vectors_df.withColumn(
                    "label", (F.col("label") == class_name).cast("double")
                )
            )
            return (
                drop_training_summary(model).setProbabilityCol("").setPredictionCol("")
            )

        return BagLogisticModel(
            list(class_counts),
            vectorizer,
            map_concurrently(dataset.sparkSession, fit_class, class_counts),
        )
