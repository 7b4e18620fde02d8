"""Utility pipeline stages: column selection, imputation, feature logging and an example text normaliser."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.stage import (
    FittedModel,
    BaseEstimator,
    Setting,
    BaseTransformer,
    get_passthrough_columns,
    get_feature_columns,
)
from cohortkit.operators.columns import fill_null_all, require_columns, select_columns

log = logging.getLogger(__name__)


class FeatureColumnSelector(BaseTransformer):
    """Selects the named features in the given order, keeping the passthrough columns."""

    columns = Setting("the features to keep; an empty list keeps all", ())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough = get_passthrough_columns(dataset)
        selected = self.settings.columns or get_feature_columns(dataset)
        return select_columns(
            dataset,
            [*passthrough, *(name for name in selected if name not in passthrough)],
        )


class ConstantImputer(BaseTransformer):
    """Imputes missing feature values with a numeric constant, cast to string for string columns."""

    value = Setting("what a missing cell becomes", -1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_null_all(
            dataset, self.settings.value, exclude=get_passthrough_columns(dataset)
        )


class TextNormaliser(BaseTransformer):
    """Normalises case and whitespace in string columns.

    Also serves as a template for custom stages: declare settings and implement `_transform`.
    """

    columns = Setting("the text columns to tidy")
    fold_case = Setting("whether to write everything in lower case", True)
    squeeze_spaces = Setting(
        "whether to trim white space and reduce inner runs of it to one blank", True
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_columns(dataset, settings.columns)

        def normalise(text: Column) -> Column:
            if settings.squeeze_spaces:
                text = F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " "))
            return F.lower(text) if settings.fold_case else text

        return dataset.withColumns(
            {name: normalise(column(name)) for name in settings.columns}
        )


@dataclass(eq=False, repr=False)
class FeatureProbeModel(FittedModel):
    """Holds the row count and feature types recorded by `FeatureProbe` at fit time. Its transform is a no-op."""

    n_rows: int
    feature_types: dict[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset


class FeatureProbe(BaseEstimator):
    """Logs the shape and data types of the training features at this point in a pipeline."""

    title = Setting("how the probe is called in the log", "probe")

    def _fit(self, dataset: DataFrame) -> FeatureProbeModel:
        dtypes = dict(dataset.dtypes)
        model = FeatureProbeModel(
            dataset.count(),
            {name: dtypes[name] for name in get_feature_columns(dataset)},
        )
        shape = (model.n_rows, len(model.feature_types))
        log.info(
            "%s: %d rows x %d features %s",
            self.settings.title,
            *shape,
            model.feature_types
        )
        return model
