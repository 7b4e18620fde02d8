"""Composite stages: sequential chains and feature unions. Both can be nested arbitrarily."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.ml.stage import (
    PATH_SEPARATOR,
    CompositeStage,
    FittedModel,
    MultiFitEstimator,
    Setting,
    get_passthrough_columns,
    get_feature_columns,
    fit_variants,
)
from cohortkit.runtime.concurrency import map_concurrently


@dataclass(eq=False, repr=False)
class ChainModel(FittedModel):
    """A fitted `Chain`. Use `model["name"]` to look up a fitted step."""

    steps: dict[str, Transformer]

    def __getitem__(self, name: str) -> Transformer:
        return self.steps[name]

    @property
    def classes(self) -> list[str]:
        """The classes of the chain's final classifier."""
        return list(self.steps.values())[-1].classes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for step in self.steps.values():
            dataset = step.transform(dataset)
        return dataset


class Chain(CompositeStage, MultiFitEstimator):
    """A pipeline of named steps, each fitted on the output of the previous step.

    Unlike in `pyspark.ml.Pipeline`, settings can be addressed by step name, and a fitted step is reused
    across all variants that give it the same settings and input.
    """

    def sharing_key(self) -> Hashable:
        return tuple(self.settings.parts)

    @classmethod
    def fit_jointly(
        cls, variants: Sequence[Self], df: DataFrame
    ) -> Iterator[tuple[int, ChainModel]]:
        step_names = list(variants[0].settings.parts)
        fitted_steps = [{} for _ in variants]

        def fit_from_step(
            step_index: int, indexes: list[int], input_df: DataFrame
        ) -> Iterator[tuple[int, ChainModel]]:
            name, outputs = step_names[step_index], []
            for positions, model in fit_variants(
                [variants[i].settings.parts[name] for i in indexes], input_df
            ):
                variant_indexes = [indexes[position] for position in positions]
                for index in variant_indexes:
                    fitted_steps[index][name] = model
                if name == step_names[-1]:
                    yield from (
                        (index, ChainModel(fitted_steps[index]))
                        for index in variant_indexes
                    )
                else:
                    outputs.append((variant_indexes, model.transform(input_df)))
            for variant_indexes, output_df in _group_variants_by_plan(outputs):
                yield from fit_from_step(step_index + 1, variant_indexes, output_df)

        return fit_from_step(0, list(range(len(variants))), df)


def _group_variants_by_plan(
    outputs: list[tuple[list[int], DataFrame]],
) -> list[tuple[list[int], DataFrame]]:
    """Group variants whose outputs have the same query plan, e.g. when two selectors choose the same features."""
    groups = []
    for indexes, df in outputs:
        for group_indexes, group_df in groups:
            if df.columns == group_df.columns and df.sameSemantics(group_df):
                group_indexes.extend(indexes)
                break
        else:
            groups.append((list(indexes), df))
    return groups


@dataclass(eq=False, repr=False)
class FeatureUnionModel(FittedModel):
    """A fitted `FeatureUnion`. Use `model["name"]` to look up a fitted branch."""

    branches: dict[str, Transformer]
    weights: dict[str, float]

    def __getitem__(self, name: str) -> Transformer:
        return self.branches[name]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Apply the branches sequentially to the same rows to avoid joining their outputs.
        # The input features and earlier branch outputs are preserved in passthrough struct columns.
        passthrough_cols = [column(name) for name in get_passthrough_columns(dataset)]
        input_struct = f"_inputs_{len(passthrough_cols)}"
        df = dataset.select(
            *passthrough_cols,
            F.struct(*map(column, get_feature_columns(dataset))).alias(input_struct),
        )
        output_cols = []
        for branch_index, (branch_name, branch) in enumerate(self.branches.items()):
            existing_cols = [column(name) for name in df.columns]
            branch_df = branch.transform(df.select(*existing_cols, f"{input_struct}.*"))
            feature_cols = get_feature_columns(branch_df)
            output_struct = f"{input_struct}_outputs_{branch_index}"
            df = branch_df.select(
                *existing_cols,
                F.struct(*map(column, feature_cols)).alias(output_struct),
            )
            weight = self.weights.get(branch_name)
            for name in feature_cols:
                value = (
                    F.col(output_struct)[name]
                    if weight is None
                    else F.col(output_struct)[name] * weight
                )
                output_cols.append(value.alias(branch_name + PATH_SEPARATOR + name))
        return df.select(*passthrough_cols, *output_cols)


class FeatureUnion(CompositeStage, MultiFitEstimator):
    """Applies named branches to the same input and concatenates their features as `branch__feature` columns."""

    weights = Setting(
        "the factor for each branch's features; a branch without one is left as it is",
        {},
    )

    def sharing_key(self) -> Hashable:
        return tuple(self.settings.parts)

    @classmethod
    def fit_jointly(
        cls, variants: Sequence[Self], df: DataFrame
    ) -> Iterator[tuple[int, FeatureUnionModel]]:
        names = list(variants[0].settings.parts)
        unknown_branches = {
            name for variant in variants for name in variant.settings.weights
        } - set(names)
        if unknown_branches:
            raise ValueError(
                f"the weights {sorted(unknown_branches)} name no branch; the branches are {names}"
            )

        def fit_branch(name: str) -> list[tuple[list[int], Transformer]]:
            return list(
                fit_variants([variant.settings.parts[name] for variant in variants], df)
            )

        fitted_branches = defaultdict(dict)
        for name, fit_results in zip(
            names, map_concurrently(df.sparkSession, fit_branch, names)
        ):
            for indexes, model in fit_results:
                for index in indexes:
                    fitted_branches[index][name] = model
        for index, variant in enumerate(variants):
            yield index, FeatureUnionModel(
                fitted_branches[index], dict(variant.settings.weights)
            )
