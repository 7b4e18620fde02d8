"""One-hot encoding with named features, in sparse (long) or wide format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortkit.functions.names import column
from cohortkit.ml.stage import FittedModel, BaseEstimator, Setting
from cohortkit.operators.columns import require_columns
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import sorted_vocabulary

MAX_WIDE_COLUMNS = 5_000


def _indicator_name(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), column(name))


def _deduplicate_column_names(
    names: Sequence[str], existing_names: Sequence[str]
) -> dict[str, str]:
    """Map names to unique aliases, adding `#n` on a case-insensitive collision with an earlier or existing name."""
    used = {name.casefold() for name in existing_names}
    reserved = {name.casefold() for name in names}
    aliases = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in used or (
            suffix > 1 and candidate.casefold() in reserved
        ):
            suffix += 1
            candidate = f"{name}#{suffix}"
        used.add(candidate.casefold())
        aliases[name] = candidate
    return aliases


@dataclass(eq=False, repr=False)
class OneHotEncoderModel(FittedModel):
    """A fitted `OneHotEncoder`. `layout` maps each `feature_name` to its `feature_index` in the encoded matrix."""

    layout: DataFrame
    width: int
    text_columns: list[str]
    numeric_columns: list[str]

    @property
    def is_too_wide(self) -> bool:
        """Whether the width exceeds `MAX_WIDE_COLUMNS`, so that only the sparse format is available."""
        return self.width > MAX_WIDE_COLUMNS

    def cells(self, df: DataFrame, keep_empty: bool = False) -> DataFrame:
        """Encode in sparse format, with one row of `feature_index`, `feature_name` and `cell` per non-zero entry.

        There is no width limit. With `keep_empty`, every input row produces one row per encoded input column,
        with null outputs for zero, null or unseen values.
        """
        entries = [
            F.struct(_indicator_name(name), F.lit(1.0)) for name in self.text_columns
        ]
        entries += [
            F.struct(F.lit(name), column(name).cast("double"))
            for name in self.numeric_columns
        ]
        passthrough_cols = [column(name) for name in self._other_columns(df)]
        exploded_df = df.select(
            *passthrough_cols, F.inline(F.array(*entries)).alias("feature_name", "cell")
        )
        is_set = F.col("feature_index").isNotNull() & (F.col("cell") != 0)
        indexed_df = lookup_join(exploded_df, self.layout, "feature_name").filter(
            is_set | F.lit(keep_empty)
        )
        output_cols = ("feature_index", "feature_name", "cell")
        return indexed_df.select(
            *passthrough_cols,
            *(F.when(is_set, F.col(name)).alias(name) for name in output_cols),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.is_too_wide:
            raise ValueError(
                f"{self.width} columns are too many for a wide table; use cells() instead"
            )

        def encode_feature(feature_name: str) -> Column:
            if feature_name in self.numeric_columns:
                return column(feature_name)
            source_col = next(
                name
                for name in self.text_columns
                if feature_name.startswith(f"{name}=")
            )
            return column(source_col).eqNullSafe(feature_name[len(source_col) + 1 :])

        names = [
            row.feature_name
            for row in self.layout.orderBy("feature_index").limit(self.width).collect()
        ]
        passthrough_cols = self._other_columns(dataset)
        indicators = [name for name in names if name not in self.numeric_columns]
        aliases = _deduplicate_column_names(
            indicators, passthrough_cols + self.numeric_columns
        )
        encoded_cols = (
            encode_feature(name).cast("double").alias(aliases.get(name, name))
            for name in names
        )
        return dataset.select(*map(column, passthrough_cols), *encoded_cols)

    def _other_columns(self, df: DataFrame) -> list[str]:
        return [
            name
            for name in df.columns
            if name not in self.text_columns + self.numeric_columns
        ]


class OneHotEncoder(BaseEstimator):
    """Creates a binary `column=value` column for each training value of a string column; no category is dropped.

    Numeric columns pass through, so cast IDs to strings first. Features are indexed in name order. Null and
    unseen values are encoded as all zeros. `transform` returns the wide format and `cells` the sparse format.

    Spark column names are case-insensitive, so in the wide format, values that differ only in case get a
    numeric suffix: `brand=ACME`, `brand=Acme#2`, `brand=acme#3`.
    """

    columns = Setting("the columns that make up the matrix")

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        input_cols = list(self.settings.columns)
        require_columns(dataset, input_cols)
        string_cols = [
            name
            for name in input_cols
            if isinstance(dataset.schema[name].dataType, StringType)
        ]
        numeric_cols = [name for name in input_cols if name not in string_cols]

        indicator_names_df = dataset.select(
            F.explode(F.array(*map(_indicator_name, string_cols)).cast("array<string>"))
        )
        numeric_names_df = dataset.sparkSession.range(1).select(
            F.explode(F.lit(numeric_cols).cast("array<string>"))
        )
        layout_df = sorted_vocabulary(
            indicator_names_df.union(numeric_names_df), "col"
        ).toDF("feature_name", "feature_index")
        return OneHotEncoderModel(
            layout_df, layout_df.count(), string_cols, numeric_cols
        )
