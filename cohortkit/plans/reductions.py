"""Dimensionality reduction: PCA and feature selection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.apps import (
    compute_device_activity,
    aggregate_device_apps,
    aggregate_device_labels,
)
from cohortkit.features.devices import (
    filter_by_split,
    get_training_devices,
    get_all_devices,
    build_numeric_features,
    join_feature_blocks,
)
from cohortkit.ml.boosting import BoostingClassifier
from cohortkit.ml.classifier import count_rows_per_class
from cohortkit.ml.compose import FeatureUnion
from cohortkit.ml.forest import ForestClassifier
from cohortkit.ml.linear import SupportVectorClassifier
from cohortkit.ml.pca import PrincipalComponents, indicator_components
from cohortkit.ml.selection import (
    SelectByImportance,
    Selection,
    anova_f_scores,
    mark_k_best,
)
from cohortkit.operators.aggregates import distinct_values
from cohortkit.operators.columns import (
    fill_null_all,
    create_small_dataframe,
    stack_tables,
)
from cohortkit.plans.sql_parts import DEVICE_ACTIVITY_CTE
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import open_dataset

log = logging.getLogger(__name__)


def pca(spark: SparkSession, folder: str) -> DataFrame:
    """Fit PCA on the training devices and project all train and test devices onto the four components."""
    dataset = open_dataset(spark, folder)
    devices = materialize(
        build_numeric_features(
            dataset, get_all_devices(dataset).select("split", "device_id")
        )
    )
    return (
        PrincipalComponents().fit(filter_by_split(devices, "train")).transform(devices)
    )


def pca_on_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project the training devices onto the principal components of their two correlated activity counts."""
    dataset = open_dataset(spark, folder)
    devices = materialize(
        fill_null_all(
            join_feature_blocks(
                dataset.train_devices.select("device_id"),
                compute_device_activity(dataset),
            )
        )
    )
    return (
        PrincipalComponents(columns=["counts", "appcounts1"])
        .fit(devices)
        .transform(devices)
    )


# With two columns, PCA reduces to a rotation whose angle has a closed-form solution.
PCA_ON_COLUMNS_SQL = f"""WITH {DEVICE_ACTIVITY_CTE},
filled AS (
    SELECT device_id, coalesce(counts, -1) AS x, coalesce(appcounts1, -1) AS y
    FROM train_devices LEFT JOIN activity USING (device_id)),
centred AS (
    SELECT device_id, x - avg(x) OVER () AS dx, y - avg(y) OVER () AS dy,
           atan2(2 * covar_pop(x, y) OVER (), var_pop(x) OVER () - var_pop(y) OVER ()) / 2 AS angle
    FROM filled),
turned AS (SELECT *, cos(angle) AS c, sin(angle) AS s FROM centred)
SELECT device_id, (c * dx + s * dy) * sign(if(abs(c) >= abs(s), c, s)) AS pc1,
       (c * dy - s * dx) * sign(if(abs(c) >= abs(s), c, -s)) AS pc2
FROM turned"""


def label_bag_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top ten principal components of the binary device-label indicator matrix."""
    dataset = open_dataset(spark, folder)
    return indicator_components(
        aggregate_device_labels(dataset, aggregate_device_apps(dataset)),
        "device_id",
        "label_id",
        k=10,
    )


def select_k_best(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Compute each app label's ANOVA F-score as a binary feature of the training devices and flag the top `k`."""
    dataset = open_dataset(spark, folder)
    devices = get_training_devices(dataset).select("device_id", "label")
    device_labels = aggregate_device_labels(
        dataset, aggregate_device_apps(dataset, devices)
    )
    feature_values = device_labels.select(
        F.col("label_id").alias("feature"), "label", F.lit(1).alias("value")
    )
    scores = mark_k_best(
        materialize(anova_f_scores(feature_values, count_rows_per_class(devices))), k
    )
    scores = scores.select(
        F.col("feature").alias("label_id"),
        F.col("total").alias("n_devices"),
        "f_score",
        "selected",
    )
    all_labels = distinct_values(dataset.app_labels, "label_id").dropna()
    return all_labels.join(scores, "label_id", "left").fillna(
        {"n_devices": 0, "selected": False}
    )


SELECT_K_BEST_SQL = """
WITH classes AS (SELECT demo_group, count(*) AS size FROM train_devices GROUP BY ALL),
labels AS (SELECT DISTINCT label_id FROM app_labels WHERE label_id IS NOT NULL),
ones AS (
    SELECT label_id, demo_group, count(DISTINCT device_id) AS k
    FROM train_devices JOIN device_events USING (device_id) JOIN app_events USING (event_id)
    JOIN app_labels USING (app_id) GROUP BY ALL),
squares AS (
    SELECT label_id, coalesce(sum(k), 0)::BIGINT AS n_devices, sum(k * (size - k) / size) AS within_classes,
           (SELECT count(*) FROM train_devices) AS n, (SELECT count(*) FROM classes) AS n_classes
    FROM labels LEFT JOIN ones USING (label_id) LEFT JOIN classes USING (demo_group) GROUP BY label_id),
scores AS (
    SELECT label_id, n_devices, (n_devices * (n - n_devices) / n - within_classes) / nullif(n_classes - 1, 0)
               / nullif(within_classes / nullif(n - n_classes, 0), 0) AS f_score
    FROM squares)
SELECT *, f_score IS NOT NULL AND row_number() OVER (ORDER BY round(f_score, 6) DESC, label_id) <= 10 AS selected
FROM scores"""


def _feature_selection_report(selection: Selection, devices: DataFrame) -> DataFrame:
    log.info(
        "the selection leaves the columns %s", selection.transform(devices).columns
    )
    rows = [
        (name, importance, name in selection.selected)
        for name, importance in selection.scores.items()
    ]
    return create_small_dataframe(
        devices.sparkSession,
        rows,
        "feature string, importance double, selected boolean",
    )


def select_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Report feature importances and selected features for a random forest and a gradient boosting model."""
    dataset = open_dataset(spark, folder)
    devices = materialize(
        build_numeric_features(dataset, get_training_devices(dataset))
    )
    models = {
        "forest": ForestClassifier(n_trees=10),
        "boosting": BoostingClassifier(n_rounds=100),
    }
    union = FeatureUnion(
        {name: SelectByImportance.of(model) for name, model in models.items()}
    ).fit(devices)
    return stack_tables(
        {name: _feature_selection_report(union[name], devices) for name in models},
        "model",
    )


def select_by_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Report coefficient magnitudes and selected features for a linear support vector classifier."""
    dataset = open_dataset(spark, folder)
    devices = materialize(
        build_numeric_features(dataset, get_training_devices(dataset))
    )
    return _feature_selection_report(
        SelectByImportance.of(SupportVectorClassifier(c=1.0)).fit(devices), devices
    )
