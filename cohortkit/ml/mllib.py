"""Adapters for using MLlib's probabilistic classifiers with string labels and named feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.classifier import (
    ClassifierModel,
    feature_array,
    count_training_rows_per_class,
)
from cohortkit.ml.stage import (
    BaseEstimator,
    StageWrapper,
    get_passthrough_columns,
    get_feature_columns,
)


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns into the `features` vector that MLlib expects."""
    return array_to_vector(feature_array(feature_cols)).alias("features")


def to_labelled_vectors(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Convert training rows to MLlib's input schema: a `features` vector and the class index as `label`."""
    label_index = (F.array_position(F.lit(list(classes)), F.col("label")) - 1).cast(
        "double"
    )
    # Setting the number of classes in the metadata saves MLlib a pass over the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return df.select(
        feature_vector(get_feature_columns(df)),
        label_index.alias("label", metadata=metadata),
    )


def drop_training_summary(
    model: ProbabilisticClassificationModel,
) -> ProbabilisticClassificationModel:
    """Drop a model's training summary. It references the session, which is not serializable after using probes."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


@dataclass(eq=False, repr=False)
class MllibModel(ClassifierModel):
    """A fitted MLlib classifier with its class and feature names."""

    features: list[str]
    model: ProbabilisticClassificationModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors_df = dataset.select(
            *map(column, get_passthrough_columns(dataset)),
            feature_vector(self.features)
        )
        probability = F.slice(
            vector_to_array(F.col("probability")), 1, len(self.classes)
        )
        return self._scored(self.model.transform(vectors_df), probability)


class MllibClassifier(StageWrapper, BaseEstimator):
    """Wraps an MLlib classifier for use in chains, stacks and searches. It must use the default column names.

    For example `MllibClassifier.of(LogisticRegression(family="multinomial"))`.
    """

    def _fit(self, dataset: DataFrame) -> MllibModel:
        classes = list(count_training_rows_per_class(dataset))
        model = self.wrapped.fit(to_labelled_vectors(dataset, classes))
        return MllibModel(
            classes, get_feature_columns(dataset), drop_training_summary(model)
        )
