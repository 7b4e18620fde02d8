"""Expressions on `probability`, the classifier output array with one entry per class."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 so that a confident misclassification cannot make the loss infinite.
PROBABILITY_EPSILON = 1e-15


def align_probabilities(
    trained_classes: Sequence[str], target_classes: Sequence[str]
) -> list[Column]:
    """Return the `probability` entry of each target class: 0 if unseen in training, null if no class was trained."""
    probability_by_class = {
        name: F.col("probability")[index] for index, name in enumerate(trained_classes)
    }
    default_probability = F.lit(0.0 if trained_classes else None).cast("double")
    return [
        probability_by_class.get(name, default_probability) for name in target_classes
    ]


def log_loss(classes: Sequence[str], rescale: bool = False) -> Column:
    """Compute per-row log loss: -ln of the `probability` entry for `label`. A missing probability counts as 0.

    The entry is clipped to a minimum of `PROBABILITY_EPSILON`. With `rescale`, all entries are clipped to
    [epsilon, 1 - epsilon] and then normalized to sum to 1.
    """
    epsilon = F.lit(PROBABILITY_EPSILON)
    label_position = F.array_position(
        F.lit(list(classes)).cast("array<string>"), F.col("label")
    )
    label_probability = F.greatest(
        F.get("probability", (label_position - 1).cast("int")), epsilon
    )
    if not rescale:
        return F.abs(F.log(label_probability))
    clipped_sum = F.aggregate(
        "probability",
        F.lit(0.0),
        lambda acc, x: acc + F.least(F.greatest(x, epsilon), 1 - epsilon),
    )
    return F.abs(F.log(F.least(label_probability, 1 - epsilon) / clipped_sum))
