"""Demographic group classifiers, with cross-validation, baselines and hyperparameter search."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.devices import (
    PHONE_COLUMNS,
    coded_phones,
    event_counts,
    first_phones,
    filter_by_split,
    get_training_devices,
    get_all_devices,
    build_numeric_features,
    join_feature_blocks,
)
from cohortkit.features.sparse import build_device_indicators
from cohortkit.functions import probabilities
from cohortkit.functions.arithmetic import total
from cohortkit.jobs import feature_family_ensemble, phone_model
from cohortkit.ml import validation
from cohortkit.ml.boosting import BoostingClassifier
from cohortkit.ml.class_errors import build_classification_report
from cohortkit.ml.classifier import explode_by_class
from cohortkit.ml.compose import Chain
from cohortkit.ml.encoders import build_brand_model_columns
from cohortkit.ml.forest import ForestClassifier
from cohortkit.ml.indicators import IndicatorClassifier
from cohortkit.ml.linear import LogisticClassifier, SupportVectorClassifier
from cohortkit.ml.one_hot_logistic import OneHotLogisticClassifier
from cohortkit.ml.persistence import load_stage, save_stage
from cohortkit.ml.search import grid_search
from cohortkit.ml.shares import ClassFrequencyClassifier
from cohortkit.ml.stage import Stage, get_settings
from cohortkit.ml.steps import ConstantImputer, FeatureColumnSelector, TextNormaliser
from cohortkit.ml.validation import Folds, cross_predict, cross_predict_each
from cohortkit.operators.columns import (
    fill_null_column,
    create_small_dataframe,
    stack_tables,
    union_all,
)
from cohortkit.plans.sql_parts import FOLDS_CTE, PHONES_CTE
from cohortkit.runtime.workspace import materialize, new_shared_folder
from cohortkit.sources.dataset import Dataset, open_dataset


def _phone_folds(data: Dataset) -> Folds:
    return Folds.stratified(
        join_feature_blocks(get_training_devices(data), first_phones(data))
    )


def _compare_classifiers(
    classifiers: dict[str, Stage], folds: Folds, name_column: str
) -> DataFrame:
    oof_predictions = cross_predict_each(classifiers, folds)
    return stack_tables(
        {name: scores.mean_log_loss() for name, scores in oof_predictions.items()},
        name_column,
    )


def stratified_folds(spark: SparkSession, folder: str, n_folds: int = 2) -> DataFrame:
    """Assign training devices to folds, splitting each class in file order to preserve the class distribution."""
    devices = open_dataset(spark, folder).train_devices.select(
        "device_id", "demo_group", "row_ord"
    )
    return validation.stratified_folds(devices, n_folds, label="demo_group").drop(
        "row_ord"
    )


STRATIFIED_FOLDS_SQL = f"WITH {FOLDS_CTE} SELECT * FROM folds"


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-of-fold log loss of class frequencies by brand, per fold and overall."""
    oof_predictions = cross_predict(
        ClassFrequencyClassifier(by="phone_brand"),
        _phone_folds(open_dataset(spark, folder)),
    )
    loss = probabilities.log_loss(oof_predictions.classes, rescale=True)
    scope = F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("scope")
    fold_totals = oof_predictions.scored.groupBy(scope).agg(
        F.count("*").alias("n_devices"), F.sum(loss).alias("summed")
    )
    overall = fold_totals.agg(F.lit("all"), total("n_devices"), F.sum("summed"))
    return fold_totals.union(overall).select(
        "scope", "n_devices", F.try_divide("summed", "n_devices").alias("log_loss")
    )


def _other_fold_count_sql(*keys: str) -> str:
    """Build a SQL expression counting devices in the other fold that match the current row on the non-null keys."""
    partition_by = ", ".join(["true", *keys])
    count_column = keys[0] if keys else "*"
    return f"(count({count_column}) OVER (PARTITION BY {partition_by}) - count({count_column}) OVER (PARTITION BY {partition_by}, fold))"


LOG_LOSS_SQL = f"""WITH {FOLDS_CTE}, {PHONES_CTE},
scored AS (
    SELECT fold, coalesce({_other_fold_count_sql("phone_brand", "demo_group")} / nullif({_other_fold_count_sql("phone_brand")}, 0),
                          {_other_fold_count_sql("demo_group")} / nullif({_other_fold_count_sql()}, 0),
                          1 / count(DISTINCT demo_group) OVER ()) AS p
    FROM folds LEFT JOIN phones USING (device_id))
SELECT coalesce('fold_' || fold, 'all') AS scope, count(*) AS n_devices, avg(-ln(greatest(p, 1e-15))) AS log_loss
FROM scored GROUP BY ROLLUP (fold)"""


def brand_model_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-of-fold log loss of the class frequency baselines: overall, by brand and by phone model."""
    data = open_dataset(spark, folder)
    folds = Folds.stratified(
        join_feature_blocks(
            get_training_devices(data), build_brand_model_columns(first_phones(data))
        )
    )
    phone_baselines = {
        name: ClassFrequencyClassifier(by=name, smoothing=10.0)
        for name in ("brand", "model")
    }
    return _compare_classifiers(
        {"prior": ClassFrequencyClassifier(), **phone_baselines}, folds, "baseline"
    )


BRAND_MODEL_BASELINES_SQL = f"""WITH {FOLDS_CTE}, {PHONES_CTE},
named AS (
    SELECT *, phone_brand AS b, phone_brand || device_model AS m,
           coalesce({_other_fold_count_sql("demo_group")} / nullif({_other_fold_count_sql()}, 0), 0) AS prior
    FROM folds LEFT JOIN phones USING (device_id)),
scored AS (
    SELECT prior, ({_other_fold_count_sql("b", "demo_group")} + 10 * prior) / ({_other_fold_count_sql("b")} + 10) AS brand,
           ({_other_fold_count_sql("m", "demo_group")} + 10 * prior) / ({_other_fold_count_sql("m")} + 10) AS model
    FROM named)
SELECT baseline, count(*) AS n_devices, avg(-ln(greatest(p, 1e-15))) AS log_loss
FROM scored UNPIVOT (p FOR baseline IN (prior, brand, model)) GROUP BY baseline"""


def class_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report out-of-fold prediction counts, top misclassification and AUC per class for the phone model baseline."""
    data = open_dataset(spark, folder)
    folds = Folds.stratified(
        join_feature_blocks(
            get_training_devices(data), build_brand_model_columns(first_phones(data))
        )
    )
    oof_predictions = cross_predict(
        ClassFrequencyClassifier(by="model", smoothing=10.0), folds
    )
    return build_classification_report(oof_predictions.scored, oof_predictions.classes)


CLASS_ERROR_REPORT_SQL = f"""WITH {FOLDS_CTE}, {PHONES_CTE},
named AS (SELECT folds.*, phone_brand || device_model AS m FROM folds LEFT JOIN phones USING (device_id)),
classes AS (SELECT DISTINCT demo_group AS class_name FROM folds),
scored AS (
    SELECT own.device_id, own.demo_group, class_name,
           round((count(*) FILTER (other.m = own.m AND other.demo_group = class_name)
                  + 10 * coalesce(avg((other.demo_group = class_name)::INT), 0))
                 / (count(*) FILTER (other.m = own.m) + 10), 12) AS p
    FROM named own CROSS JOIN classes LEFT JOIN named other ON other.fold <> own.fold GROUP BY ALL),
guesses AS (SELECT demo_group, first(class_name ORDER BY p DESC, class_name) AS guess FROM scored
            GROUP BY device_id, demo_group),
confusions AS (
    SELECT demo_group AS class_name, guess, count(*) AS n FROM guesses WHERE guess <> demo_group
    GROUP BY demo_group, guess QUALIFY row_number() OVER (PARTITION BY demo_group ORDER BY n DESC, guess) = 1),
areas AS (
    SELECT class_name, avg((sign(a.p - b.p) + 1) / 2) AS auc FROM scored a JOIN scored b USING (class_name)
    WHERE a.demo_group = class_name AND b.demo_group <> class_name GROUP BY class_name),
totals AS (
    SELECT class_name, count(*) FILTER (demo_group = class_name) AS n_true,
           count(*) FILTER (guess = class_name) AS n_predicted,
           count(*) FILTER (demo_group = class_name AND guess = class_name) AS n_correct
    FROM classes CROSS JOIN guesses GROUP BY class_name)
SELECT totals.*, guess AS confused_with, coalesce(n, 0) AS n_confused, auc
FROM totals LEFT JOIN confusions USING (class_name) LEFT JOIN areas USING (class_name)"""


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold class probabilities from one-vs-rest logistic regression on encoded phone columns."""
    data = open_dataset(spark, folder)
    devices = ConstantImputer().transform(
        join_feature_blocks(get_training_devices(data), coded_phones(data))
    )
    return cross_predict(
        LogisticClassifier(c=1.0), Folds.stratified(devices)
    ).per_class()


def linear_svc_ovr(spark: SparkSession, folder: str) -> DataFrame:
    """Return test device scores and predicted classes from a linear SVC trained on encoded phone columns."""
    data = open_dataset(spark, folder)
    devices = materialize(
        ConstantImputer().transform(
            join_feature_blocks(get_all_devices(data), coded_phones(data))
        )
    )
    model = SupportVectorClassifier(c=1.0).fit(filter_by_split(devices, "train"))
    scores = explode_by_class(
        model.transform(filter_by_split(devices, "test")), model.classes, "score"
    )
    is_predicted = F.col("class_name") == F.col("prediction")
    return scores.select(
        "device_id", "class_name", "score", is_predicted.alias("predicted")
    )


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold class probabilities from ten fully grown trees on encoded phones and event and app counts."""
    data = open_dataset(spark, folder)
    folds = Folds.stratified(build_numeric_features(data, get_training_devices(data)))
    return cross_predict(ForestClassifier(n_trees=10), folds).per_class()


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold class probabilities from boosted trees on encoded phones and event and app counts."""
    data = open_dataset(spark, folder)
    folds = Folds.stratified(build_numeric_features(data, get_training_devices(data)))
    return cross_predict(
        BoostingClassifier(n_rounds=100, learning_rate=0.1, depth=3), folds
    ).per_class()


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the phone classifier, then predict class probabilities for every known device."""
    data = open_dataset(spark, folder)
    model_folder = new_shared_folder(spark, "phone-model")
    phones = materialize(first_phones(data))
    save_stage(
        spark, phone_model.train(get_training_devices(data), phones), model_folder
    )
    device_ids = union_all(
        df.select("device_id") for df in (data.train_devices, data.test_devices, phones)
    )
    return phone_model.score_devices(
        load_stage(spark, model_folder), device_ids.distinct(), phones
    )


def stacked_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold class probabilities from logistic regression stacked on phone and activity classifiers."""
    data = open_dataset(spark, folder)
    devices = join_feature_blocks(
        get_training_devices(data),
        first_phones(data),
        event_counts(data, "event_count"),
    )
    folds = Folds.stratified(fill_null_column(devices, "event_count", 0))
    return cross_predict(
        feature_family_ensemble.build_stacked_classifier(), folds
    ).per_class()


def grid_search_cv(
    spark: SparkSession, folder: str, search_folder: str | None = None
) -> DataFrame:
    """Tune the one-hot phone column and regularization; return all CV losses and the best model's refit loss.

    Pass the `search_folder` of an interrupted search to resume it.
    """
    folds = _phone_folds(open_dataset(spark, folder))
    pipeline = Chain(
        {"feature": FeatureColumnSelector(), "logistic": OneHotLogisticClassifier()}
    )
    param_grid = {
        "feature__columns": [[name] for name in PHONE_COLUMNS],
        "logistic__c": [10.0, 1.0, 0.1],
    }
    search = grid_search(
        pipeline, param_grid, folds, search_folder or new_shared_folder(spark, "search")
    )
    refit_loss = (
        search.model.transform(folds.rows)
        .agg(F.avg(probabilities.log_loss(folds.classes)))
        .first()[0]
    )

    rows = []
    for candidate in search.candidates:
        (feature,), c = candidate.settings.values()
        is_best = candidate is search.best
        rows.append(
            (
                feature,
                c,
                candidate.cv_log_loss,
                is_best,
                refit_loss if is_best else None,
            )
        )
    schema = "feature string, c double, cv_log_loss double, is_best boolean, refit_log_loss double"
    return create_small_dataframe(spark, rows, schema)


def best_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tune text normalization and smoothing for the brand baseline; report all candidates and flag the best."""
    classifier = Chain(
        {
            "tidy": TextNormaliser(columns=["phone_brand"]),
            "shares": ClassFrequencyClassifier(by="phone_brand"),
        }
    )
    param_grid = {
        "tidy__fold_case": [False, True],
        "shares__smoothing": [1.0, 10.0, 100.0],
    }
    search = grid_search(
        classifier,
        param_grid,
        _phone_folds(open_dataset(spark, folder)),
        new_shared_folder(spark, "search"),
    )
    rows = [
        (
            json.dumps(get_settings(classifier) | candidate.settings),
            candidate.cv_log_loss,
            candidate is search.best,
        )
        for candidate in search.candidates
    ]
    return create_small_dataframe(
        spark, rows, "params string, log_loss double, is_best boolean"
    )


def feature_family_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare out-of-fold log loss as feature families are added one at a time."""
    data = open_dataset(spark, folder)
    folds = Folds.stratified(get_training_devices(data))
    feature_sets = {
        "phone": ["brand", "model"],
        "phone_events": ["brand", "model", "activity"],
        "phone_events_labels": ["brand", "model", "activity", "label"],
    }
    indicators = build_device_indicators(
        data, data.train_devices, feature_sets["phone_events_labels"]
    )
    models = {
        name: IndicatorClassifier(indicators=indicators, families=families)
        for name, families in feature_sets.items()
    }
    losses = _compare_classifiers(
        {"none": ClassFrequencyClassifier(), **models}, folds, "feature_set"
    )
    return losses.withColumnRenamed("log_loss", "cv_log_loss")


def app_bag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold class probabilities using the full sparse feature set: brand, model, apps and labels."""
    data = open_dataset(spark, folder)
    families = ["brand", "model", "app", "label"]
    indicators = build_device_indicators(data, data.train_devices, families)
    classifier = IndicatorClassifier(indicators=indicators, families=families)
    return cross_predict(
        classifier, Folds.stratified(get_training_devices(data))
    ).per_class()
