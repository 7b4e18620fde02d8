"""Per-class classification metrics: confusion counts and one-vs-rest AUC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.arithmetic import total
from cohortkit.ml.classifier import explode_by_class
from cohortkit.operators.ordering import running_total
from cohortkit.runtime.workspace import materialize

# Round probabilities to this many decimals so that floating-point error does not break ties.
_DECIMALS = 12


def build_classification_report(
    scored_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute per-class metrics from rows with a true `label` and a `probability` array aligned with `classes`.

    Each output row has the class's support (`n_true`), prediction count (`n_predicted`), true positives (`n_correct`),
    most frequent incorrect prediction and its count (`confused_with`, `n_confused`), and one-vs-rest ROC AUC (`auc`).
    Ties between classes go to the first name in sort order, and null probabilities are treated as 0.
    """
    labels = sorted(classes)
    rounded = (
        F.round(
            F.coalesce(F.col("probability")[classes.index(name)], F.lit(0.0)), _DECIMALS
        )
        for name in labels
    )
    df = materialize(
        scored_df.select(
            "label", F.array(*rounded).cast("array<double>").alias("probability")
        )
    )

    argmax = (F.array_position("probability", F.array_max("probability")) - 1).cast(
        "int"
    )
    confusion_df = df.groupBy(
        "label", F.lit(labels).cast("array<string>")[argmax].alias("predicted")
    ).count()
    is_correct = F.col("label") == F.col("predicted")
    actual_df = confusion_df.groupBy(F.col("label").alias("class_name")).agg(
        total("count").alias("n_true"),
        total("count", is_correct).alias("n_correct"),
        F.min(F.when(~is_correct, F.struct(-F.col("count"), "predicted")))[
            "predicted"
        ].alias("confused_with"),
        F.max(F.when(~is_correct, F.col("count"))).alias("n_confused"),
    )
    predicted_df = confusion_df.groupBy(F.col("predicted").alias("class_name")).agg(
        total("count").alias("n_predicted")
    )
    report_df = (
        _compute_auc_per_class(df, labels)
        .join(actual_df, "class_name", "left")
        .join(predicted_df, "class_name", "left")
    )
    count_cols = ["n_true", "n_predicted", "n_correct"]
    return report_df.fillna(0, [*count_cols, "n_confused"]).select(
        "class_name", *count_cols, "confused_with", "n_confused", "auc"
    )


def _compute_auc_per_class(scored_df: DataFrame, classes: list[str]) -> DataFrame:
    """Compute AUC with the Mann-Whitney formula, ranking by a range-partitioned sort to avoid pairwise comparisons."""
    is_positive = F.col("label") == F.col("class_name")
    ties = explode_by_class(scored_df, classes).groupBy(
        "class_index", "class_name", "probability"
    )
    ties = materialize(
        ties.agg(
            F.count("*").alias("n"),
            F.count_if(is_positive).cast("double").alias("n_own"),
        )
    )
    ranked_df = running_total(ties, ["class_index", "probability"], "n", "up_to")
    n_pos = F.sum("n_own")
    rank_offset = F.min(F.col("up_to") - F.col("n"))
    u_statistic = F.sum(F.col("n_own") * (F.col("up_to") - F.col("n") / 2)) - n_pos * (
        rank_offset + n_pos / 2
    )
    return ranked_df.groupBy("class_name").agg(
        F.try_divide(u_statistic, n_pos * (F.sum("n") - n_pos)).alias("auc")
    )
