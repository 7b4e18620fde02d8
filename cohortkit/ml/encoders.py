"""Encoders for categorical features.

Fitted mappings are stored as DataFrames and applied with a join, so a vocabulary can be as large as
the data. (`StringIndexer` holds its vocabulary in one array and sorts numbers as strings.) Mappings are
fixed at fit time: transforming new rows never changes the codes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.functions.text import concat_text
from cohortkit.ml.stage import FittedModel, BaseEstimator, Setting
from cohortkit.operators.aggregates import count_by_key
from cohortkit.operators.columns import require_columns
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import sorted_vocabulary
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.workspace import materialize


@dataclass(eq=False, repr=False)
class OrdinalEncoderModel(FittedModel):
    """A fitted `OrdinalEncoder`, with one `value`-to-`code` lookup table per column."""

    vocabularies: dict[str, DataFrame]
    unknown_code: int | None
    fail_on_unseen: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.vocabularies)
        encoded_df = dataset
        for name, vocabulary_df in self.vocabularies.items():
            joined_df = lookup_join(
                encoded_df, vocabulary_df.toDF(name, "_code"), name, skew_from=dataset
            )
            encoded_df = joined_df.select(
                *(
                    self._code(name).alias(name) if col == name else column(col)
                    for col in dataset.columns
                )
            )
        return encoded_df

    def _code(self, name: str) -> Column:
        fallback = F.lit(self.unknown_code).cast("bigint")
        if self.fail_on_unseen:
            error_message = F.concat(
                F.lit(f"{name} has a value not seen in training: "),
                column(name).cast("string"),
            )
            fallback = F.when(
                column(name).isNotNull(), F.raise_error(error_message)
            ).otherwise(fallback)
        return F.coalesce("_code", fallback)


class OrdinalEncoder(BaseEstimator):
    """Encodes each value as its zero-based index in the column's sorted distinct training values."""

    columns = Setting("the columns to encode")
    unknown_code = Setting(
        "the code of null and unseen values; None leaves them null", -1
    )
    fail_on_unseen = Setting("whether an unseen value fails the job instead", False)

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        settings = self.settings
        require_columns(dataset, settings.columns)
        vocabularies = map_concurrently(
            dataset.sparkSession,
            lambda name: (name, sorted_vocabulary(dataset, name)),
            settings.columns,
        )
        return OrdinalEncoderModel(
            dict(vocabularies), settings.unknown_code, settings.fail_on_unseen
        )


def build_brand_model_columns(df: DataFrame, separator: str = "") -> DataFrame:
    """Replace `phone_brand` and `device_model` with `brand` and `model`, where `model` concatenates both inputs."""
    brand_model = concat_text("phone_brand", "device_model", separator)
    return df.withColumns({"brand": F.col("phone_brand"), "model": brand_model}).drop(
        "phone_brand", "device_model"
    )


@dataclass(eq=False, repr=False)
class BrandModelEncoderModel(FittedModel):
    """A fitted `BrandModelEncoder`, with vocabularies for brands and concatenated brand-model strings."""

    codes: OrdinalEncoderModel
    separator: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.codes.transform(build_brand_model_columns(dataset, self.separator))


class BrandModelEncoder(BaseEstimator):
    """Replaces `phone_brand` and `device_model` with the ordinal codes `brand` and `model` (-1 if null or unseen).

    Model names are not unique across brands, so `model` encodes the brand and model together.
    """

    separator = Setting("what stands between brand and model", "")

    def _fit(self, dataset: DataFrame) -> BrandModelEncoderModel:
        separator = self.settings.separator
        encoder_model = OrdinalEncoder(columns=["brand", "model"]).fit(
            build_brand_model_columns(dataset, separator)
        )
        return BrandModelEncoderModel(encoder_model, separator)


@dataclass(eq=False, repr=False)
class CountEncoderModel(FittedModel):
    """A fitted `CountEncoder`, with a two-column lookup table of input values and their training counts."""

    counts: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col, output_col = self.counts.columns
        joined_df = lookup_join(dataset, self.counts, input_col)
        return joined_df.select(
            *map(column, dataset.columns),
            F.coalesce(column(output_col), F.lit(0)).alias(output_col),
        )


class CountEncoder(BaseEstimator):
    """Adds a column with each value's count in the training data, or 0 for null and unseen values."""

    counted = Setting("the column whose values are counted")
    output = Setting("the name of the new feature")

    def _fit(self, dataset: DataFrame) -> CountEncoderModel:
        input_col = self.settings.counted
        return CountEncoderModel(
            materialize(
                count_by_key(dataset, input_col, input_col, self.settings.output)
            )
        )
