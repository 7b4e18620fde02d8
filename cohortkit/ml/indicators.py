"""A classifier for bags of indicators, such as a device's apps, with no limit on vocabulary size.

A linear model would need a vocabulary-sized weight vector in every task. Instead, each indicator's
weights are its smoothed log class ratios, as in naive Bayes: they are fitted with one aggregation and
applied with one join. Indicators are highly correlated, so the summed scores would be overconfident. A
small logistic regression on the sums per family and class converts them to calibrated probabilities.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.classifier import (
    ConstantModel,
    count_classes_by_key,
    count_rows_per_class,
)
from cohortkit.ml.compose import ChainModel
from cohortkit.ml.linear import LogisticClassifier
from cohortkit.ml.stage import (
    FittedModel,
    MultiFitEstimator,
    Setting,
    get_passthrough_columns,
    describe,
)
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.skew import fits_broadcast
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.workspace import materialize

# Broadcast the counts of this many of the most frequent indicators, regardless of vocabulary size.
COMMON_INDICATORS = 50_000


def _select_keyed_indicators(
    indicators_df: DataFrame, families: Sequence[str], devices_df: DataFrame
) -> DataFrame:
    """Filter indicators to the given devices and families, and add a `key` that is unique across families."""
    filtered_df = indicators_df.filter(F.col("family").isin(list(families)))
    joined_df = lookup_join(
        filtered_df, devices_df, "device_id", "inner", skew_from=indicators_df
    )
    return joined_df.withColumn("key", F.concat_ws("=", "family", "item"))


def _get_most_common_counts(counts_df: DataFrame) -> DataFrame | None:
    """Return the counts of the top `COMMON_INDICATORS` indicators, or None if all counts can be broadcast."""
    if fits_broadcast(counts_df) or counts_df.count() <= COMMON_INDICATORS:
        return None
    n_devices = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return materialize(
        counts_df.orderBy(n_devices.desc(), "key").limit(COMMON_INDICATORS)
    )


@dataclass(eq=False, repr=False)
class IndicatorCountModel(FittedModel):
    """Stores training device counts per indicator and class, and outputs one feature per family and class.

    If `counts` is too large to broadcast, `common` holds a copy of its most frequent keys for a broadcast join.
    Only rows with the remaining keys go through a shuffle join.
    """

    indicators: DataFrame
    families: list[str]
    counts: DataFrame
    sizes: dict[str, int]
    smoothing: float
    common: DataFrame | None = None

    def feature_names(self) -> list[str]:
        """Return the feature names, ordered by family and then by class."""
        return [
            f"{family}_{index}"
            for family in self.families
            for index in range(len(self.sizes))
        ]

    def summed(self, devices_df: DataFrame, leave_out_own: bool) -> DataFrame:
        """Sum each device's log ratios per family and class, and divide by the square root of the indicator count.

        Set `leave_out_own` for training devices to exclude their own contribution to the counts (leave-one-out).
        Otherwise, rare apps would leak the label.
        """
        ids_df = devices_df.select(
            "device_id", *(["label"] if leave_out_own else [])
        ).distinct()
        partials_df = self._partial_sums(
            _select_keyed_indicators(self.indicators, self.families, ids_df),
            leave_out_own,
        )

        def sum_for_family(family: str, value: Column) -> Column:
            return F.sum(F.when(F.col("family") == family, value))

        feature_cols = self.feature_names()
        agg_exprs = (
            sum_for_family(family, F.col("sums")[index])
            / F.sqrt(sum_for_family(family, F.col("n")))
            for family in self.families
            for index in range(len(self.sizes))
        )
        wide_df = partials_df.groupBy("device_id").agg(
            *(expr.alias(name) for expr, name in zip(agg_exprs, feature_cols))
        )
        passthrough_df = devices_df.select(
            *map(column, get_passthrough_columns(devices_df))
        )
        return passthrough_df.join(wide_df, "device_id", "left").fillna(
            0.0, feature_cols
        )

    def _partial_sums(self, keyed_df: DataFrame, leave_out_own: bool) -> DataFrame:
        """Return partial aggregates of the indicator count (`n`) and log ratios (`sums`) per device and family."""
        log_ratios = list(self._log_ratios(leave_out_own))
        agg_exprs = F.array(*map(F.sum, log_ratios)).alias("sums"), F.count("*").alias(
            "n"
        )
        if self.common is None:
            return (
                keyed_df.join(F.broadcast(self.counts), "key", "left")
                .groupBy("device_id", "family")
                .agg(*agg_exprs)
            )
        common_df = (
            keyed_df.join(F.broadcast(self.common), "key")
            .groupBy("device_id", "family")
            .agg(*agg_exprs)
        )
        rare_df = keyed_df.join(F.broadcast(self.common), "key", "left_anti").join(
            self.counts, "key", "left"
        )
        rare_df = rare_df.select(
            "device_id",
            "family",
            F.array(*log_ratios).alias("sums"),
            F.lit(1).alias("n"),
        )
        return common_df.unionByName(rare_df).repartition("device_id")

    def _log_ratios(self, leave_out_own: bool) -> Iterator[Column]:
        """Yield ln(smoothed P(class | indicator) / P(class)) for each class."""
        n_devices = sum(self.sizes.values()) - leave_out_own
        n_with_indicator = sum(
            F.col("counts")[index] for index in range(len(self.sizes))
        ) - int(leave_out_own)
        for index, (class_name, class_count) in enumerate(self.sizes.items()):
            n_excluded = (
                (F.col("label") == class_name).cast("int")
                if leave_out_own
                else F.lit(0)
            )
            prior = F.greatest(class_count - n_excluded, F.lit(1)) / n_devices
            n_in_class = F.col("counts")[index] - n_excluded
            yield F.log(
                (n_in_class / prior + self.smoothing)
                / (n_with_indicator + self.smoothing)
            )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.summed(dataset, leave_out_own=False)


class IndicatorClassifier(MultiFitEstimator):
    """Classifies devices using only their indicators; the input's feature columns are ignored."""

    indicators = Setting(
        "one row of `device_id`, `family` and `item` per indicator of the devices to fit or score"
    )
    families = Setting("the families to use")
    smoothing = Setting(
        "the number of imagined devices with the overall class shares per indicator",
        10.0,
    )
    c = Setting("the inverse regularisation of the logistic regression", 1.0)

    def sharing_key(self) -> Hashable:
        return describe(self.settings.indicators), self.settings.smoothing

    @classmethod
    def fit_jointly(
        cls, variants: Sequence[Self], df: DataFrame
    ) -> Iterator[tuple[int, FittedModel]]:
        class_counts = count_rows_per_class(df)
        settings = variants[0].settings
        if len(class_counts) < 2:
            return enumerate([ConstantModel.of(class_counts)] * len(variants))
        families = list(
            dict.fromkeys(
                family for variant in variants for family in variant.settings.families
            )
        )
        keyed_df = _select_keyed_indicators(
            settings.indicators, families, df.select("device_id", "label")
        )
        counts_df = materialize(
            count_classes_by_key(keyed_df, F.col("key"), list(class_counts))
        )
        count_model = IndicatorCountModel(
            settings.indicators,
            families,
            counts_df,
            class_counts,
            settings.smoothing,
            _get_most_common_counts(counts_df),
        )
        train_df = materialize(count_model.summed(df, leave_out_own=True))

        def calibrate(variant: Self) -> ChainModel:
            variant_model = replace(
                count_model, families=list(variant.settings.families)
            )
            features_df = train_df.select("label", *variant_model.feature_names())
            return ChainModel(
                {
                    "evidence": variant_model,
                    "classifier": LogisticClassifier(c=variant.settings.c).fit(
                        features_df
                    ),
                }
            )

        return enumerate(map_concurrently(df.sparkSession, calibrate, variants))
