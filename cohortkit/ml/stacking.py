"""Stacking ensemble: a final classifier trained on the predicted probabilities of several base classifiers."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.probabilities import align_probabilities
from cohortkit.ml.classifier import ConstantModel
from cohortkit.ml.compose import ChainModel, FeatureUnionModel
from cohortkit.ml.stage import (
    CompositeStage,
    FittedModel,
    BaseEstimator,
    Setting,
    Stage,
)
from cohortkit.ml.validation import Folds
from cohortkit.operators.columns import union_all
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.workspace import materialize, release_driver_memory


@dataclass(eq=False, repr=False)
class ProbabilityFeatures(FittedModel):
    """Applies a classifier and outputs its probabilities for `classes` as the features `p0`, `p1`, ..."""

    model: Transformer
    classes: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = align_probabilities(self.model.classes, self.classes)
        features = {
            f"p{index}": F.coalesce(prob, F.lit(0.0))
            for index, prob in enumerate(probabilities)
        }
        return self.model.transform(dataset).withColumns(features).drop("probability")


class StackedClassifier(CompositeStage, BaseEstimator):
    """Stacking ensemble whose `parts` are the base classifiers followed by the final classifier.

    The final classifier is trained only on out-of-fold probabilities, since it would otherwise favour
    whichever base model overfits most. New rows are scored with base models fitted on the full
    training set.
    """

    n_folds = Setting(
        "the number of inner folds that give the held-out base probabilities", 2
    )
    weights = Setting("the factor for each base's probabilities; equal by default", {})

    def _fit(self, dataset: DataFrame) -> ChainModel:
        spark = dataset.sparkSession
        settings = self.settings
        *base_stages, (final_name, final_stage) = settings.parts.items()
        folds = Folds.stratified(dataset.drop("fold"), settings.n_folds)

        def fit_base(
            classifier: Stage, train_df: DataFrame | None
        ) -> ProbabilityFeatures:
            model = (
                ConstantModel.of({}) if train_df is None else classifier.fit(train_df)
            )
            release_driver_memory(spark)
            return ProbabilityFeatures(model, folds.classes)

        # Fit one base classifier at a time, since every running fit keeps plans and broadcasts in memory.
        train_dfs = [folds.rows, *map(folds.training, folds.numbers)]
        fitted = {
            name: map_concurrently(spark, partial(fit_base, stage), train_dfs)
            for name, stage in base_stages
        }
        full_model, *fold_models = (
            FeatureUnionModel(dict(zip(fitted, models)), dict(settings.weights))
            for models in zip(*fitted.values())
        )
        out_of_fold_df = union_all(
            model.transform(folds.held_out(n))
            for n, model in zip(folds.numbers, fold_models)
        )
        return ChainModel(
            {
                "bases": full_model,
                final_name: final_stage.fit(materialize(out_of_fold_df)),
            }
        )
