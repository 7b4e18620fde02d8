"""Base classes for pipeline stages, feature column conventions, and settings that can be tuned by name.

A stage operates on a DataFrame with one named column per feature. `PASSTHROUGH_COLUMNS` and any column
whose name starts with an underscore are not features: every stage passes them through unchanged. IDs and
labels therefore stay on their rows and never need to be aligned by position.
"""

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

PASSTHROUGH_COLUMNS = ("split", "device_id", "row_ord", "fold", "label")

# Separates a step's name from the name of its setting, as in "classifier__learning_rate".
PATH_SEPARATOR = "__"

Stage = Estimator | Transformer

_REQUIRED = object()


def get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-feature columns."""
    return [
        name
        for name in df.columns
        if name in PASSTHROUGH_COLUMNS or name.startswith("_")
    ]


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the names of the feature columns."""
    passthrough_cols = get_passthrough_columns(df)
    return [name for name in df.columns if name not in passthrough_cols]


class Setting(Param):
    """A Spark `Param` that is declared in one line, with its default, and named after its attribute."""

    def __init__(self, doc: str, default: Any = _REQUIRED):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Tunable(Params):
    """Accepts its `Setting`s as keyword arguments and exposes their values through `settings`."""

    def __init__(self, **values: Any):
        super().__init__()
        declared = {
            param.name: getattr(param, "default", _REQUIRED) for param in self.params
        }
        unknown = [name for name in values if name not in declared]
        if unknown:
            raise ValueError(
                f"{type(self).__name__} has no settings {unknown}; it has {list(declared)}"
            )
        self._setDefault(
            **{
                name: default
                for name, default in declared.items()
                if default is not _REQUIRED
            }
        )
        self._set(**values)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every setting."""
        unset = [param.name for param in self.params if not self.isDefined(param)]
        if unset:
            raise ValueError(f"{type(self).__name__} needs the settings {unset}")
        return SimpleNamespace(**get_own_settings(self))


class BaseTransformer(
    Tunable, Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stateless transformers. Subclasses declare `Setting`s and implement `_transform`."""


class BaseEstimator(Tunable, Estimator):
    """Base class for estimators. Subclasses declare `Setting`s and implement `_fit`."""


class MultiFitEstimator(BaseEstimator):
    """An estimator whose variants with different settings can share work, such as passes over the data."""

    @classmethod
    @abstractmethod
    def fit_jointly(
        cls, variants: Sequence[Self], df: DataFrame
    ) -> Iterator[tuple[int, Transformer]]:
        """Yield each variant's index and fitted model, in any order."""

    def sharing_key(self) -> Hashable:
        """Return the grouping key for `fit_jointly`. Only variants with equal keys are fitted together."""
        return None

    def _fit(self, dataset: DataFrame) -> Transformer:
        [(_, model)] = self.fit_jointly([self], dataset)
        return model


class CompositeStage(Tunable):
    """A stage composed of named child stages, whose settings are addressed as `child__setting`."""

    parts = Setting("the stages by name, in order")

    def __init__(self, parts: Mapping[str, Stage], **values: Any):
        invalid_names = [
            name
            for name in parts
            if not name or name[0] == "_" or PATH_SEPARATOR in name
        ]
        if invalid_names or not parts:
            raise ValueError(
                f"need at least one part, named without '__' or a leading '_'; got {list(parts)}"
            )
        super().__init__(parts=dict(parts), **values)


class StageWrapper(CompositeStage):
    """Wraps a single stage, whose settings are addressed as `model__setting`."""

    @classmethod
    def of(cls, model: Stage) -> Self:
        """Wrap the given stage."""
        return cls({"model": model})

    @property
    def wrapped(self) -> Stage:
        """The wrapped stage."""
        return self.settings.parts["model"]


@dataclass(eq=False, repr=False)
class FittedModel(Model):
    """Base class for fitted models. Subclasses are dataclasses whose fields hold the persisted state."""

    def __post_init__(self) -> None:
        Model.__init__(self)


def get_own_settings(stage: Params) -> dict[str, Any]:
    """Return a stage's own parameter values by name. Also works for built-in Spark stages."""
    return {
        param.name: stage.getOrDefault(param)
        for param in stage.params
        if stage.isDefined(param)
    }


def get_settings(stage: Params) -> dict[str, Any]:
    """Return the settings of a stage and its nested stages, keyed by paths like `branch__step__setting`."""
    settings = get_own_settings(stage)
    parts = settings.pop("parts") if isinstance(stage, CompositeStage) else {}
    for part_name, part in parts.items():
        settings |= {
            part_name + PATH_SEPARATOR + name: value
            for name, value in get_settings(part).items()
        }
    return settings


def with_settings(stage: Stage, overrides: Mapping[str, Any]) -> Stage:
    """Return a copy of a stage with settings overridden by path. Raise `ValueError` for an unknown path."""
    for path, value in overrides.items():
        name, separator, subpath = path.partition(PATH_SEPARATOR)
        parts = stage.settings.parts if isinstance(stage, CompositeStage) else {}
        if separator and name in parts:
            stage = stage.copy(
                {
                    stage.parts: parts
                    | {name: with_settings(parts[name], {subpath: value})}
                }
            )
        elif not separator and stage.hasParam(name):
            stage = stage.copy({stage.getParam(name): value})
        else:
            raise ValueError(
                f"no setting {path!r} in {type(stage).__name__}; it has {list(get_settings(stage))}"
            )
    return stage


def describe(value: Any) -> str:
    """Return a string that identifies a stage by its type and settings and is stable across runs."""
    if isinstance(value, Params):
        return f"{type(value).__module__}.{type(value).__qualname__}{describe(get_own_settings(value))}"
    if isinstance(value, Mapping):
        return (
            "{"
            + ", ".join(f"{name}: {describe(item)}" for name, item in value.items())
            + "}"
        )
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(map(describe, value)) + "]"
    if isinstance(value, DataFrame):
        return f"table {value.semanticHash()}"
    return repr(value)


def fit_variants(
    variants: Sequence[Stage], df: DataFrame
) -> Iterator[tuple[list[int], Transformer]]:
    """Fit multiple stages on one DataFrame, avoiding redundant work.

    Identical stages are fitted once, and compatible `MultiFitEstimator`s are fitted together. Yields each
    distinct model as soon as it is ready, with the indexes of the corresponding variants.
    """
    indexes_by_signature = defaultdict(list)
    for index, variant in enumerate(variants):
        indexes_by_signature[describe(variant)].append(index)

    multi_fit_groups = defaultdict(list)
    for indexes in indexes_by_signature.values():
        stage = variants[indexes[0]]
        if isinstance(stage, MultiFitEstimator):
            multi_fit_groups[type(stage), stage.sharing_key()].append(indexes)
        else:
            yield indexes, stage.fit(df) if isinstance(stage, Estimator) else stage

    for (estimator_cls, _), groups in multi_fit_groups.items():
        for group_index, model in estimator_cls.fit_jointly(
            [variants[indexes[0]] for indexes in groups], df
        ):
            yield groups[group_index], model
