"""Logistic regression on brand and app categories, with an optional single-file submission in template order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.apps import join_label_categories, aggregate_device_apps
from cohortkit.features.devices import (
    first_phones,
    filter_by_split,
    get_all_devices,
    join_validated_feature_blocks,
)
from cohortkit.jobs.common import JobResult, deliver
from cohortkit.ml.bag_logistic import BagLogisticClassifier
from cohortkit.operators.joins import fanout_join, prepare_small_join_side
from cohortkit.sources.dataset import Dataset, load_dataset
from cohortkit.sources.schemas import INPUT_TABLES, TEMPLATE
from cohortkit.sources.submissions import (
    submission_from_template,
    template_classes,
    write_submission_file,
)

TABLES = (*INPUT_TABLES, TEMPLATE)


def aggregate_device_categories(data: Dataset) -> DataFrame:
    """Collect the distinct app `categories` of each device. Array size is bounded by the size of the category table."""
    app_categories = prepare_small_join_side(
        join_label_categories(data).select("app_id", "category").dropna().distinct()
    )
    device_categories = fanout_join(
        aggregate_device_apps(data).drop("n"), app_categories, "app_id", "inner"
    )
    return device_categories.groupBy("device_id").agg(
        F.collect_set("category").alias("categories")
    )


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    category_file: str | None = None,
    single_file: bool = False,
) -> JobResult:
    """Fit once and write one row per template device. Without training devices, all probabilities are null.

    `category_file` is the name of the category file in the input folder. Its `game` column is optional.
    """
    data = load_dataset(spark, input_folder, TABLES, category_file)
    template = data.submission_template
    feature_blocks = {
        "brand": first_phones(data).drop("device_model"),
        "categories": aggregate_device_categories(data),
    }
    devices = join_validated_feature_blocks(get_all_devices(data), feature_blocks)
    train_df = filter_by_split(devices, "train").filter(
        F.col("label").isin(template_classes(template))
    )
    model = BagLogisticClassifier(c=1.0).fit(train_df)
    submission = submission_from_template(
        model.transform(filter_by_split(devices, "test")), model.classes, template
    )
    if single_file:
        return JobResult(
            write_submission_file(submission, input_folder, output_folder), model
        )
    return deliver(submission, output_folder, model)
