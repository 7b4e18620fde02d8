"""Dataset extracts: a denormalized table, or a small sample for trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.features.apps import join_label_categories
from cohortkit.operators.columns import drop_columns, select_columns, stack_tables
from cohortkit.operators.joins import fanout_join, lookup_join, prepare_small_join_side
from cohortkit.operators.sampling import sample_rows
from cohortkit.operators.skew import (
    register_join_keys,
    fits_broadcast,
    estimate_num_partitions,
)
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import Dataset
from cohortkit.sources.schemas import DEVICE_LISTS, TEMPLATE

LINKED_TABLES = (*DEVICE_LISTS, "device_brands", "device_events", "app_events")


def denormalize(data: Dataset) -> DataFrame:
    """Left-join devices to their events, phones, apps, labels and categories, and drop the join keys.

    Nothing is deduplicated, so a device with two phone rows has all its rows twice. The device side and
    the app side are built separately and joined in the final shuffle, so the wide rows are never shuffled.
    """
    devices = stack_tables(
        {"train": data.train_devices, "test": data.test_devices}, "split"
    ).drop("row_ord")
    phones = data.device_brands.drop("row_ord")
    joined = fanout_join(
        fanout_join(devices, phones, "device_id"),
        data.device_events,
        "device_id",
        skew_from=phones,
    )
    devices_with_events = materialize(joined.drop("device_id"))
    register_join_keys(data.app_events, "event_id", "app_id")
    n_tasks = estimate_num_partitions(data.app_events)

    # Label ids are cheaper to shuffle than category strings, so join categories last if they can be broadcast.
    can_broadcast_categories = fits_broadcast(data.label_categories)
    labels = (
        data.app_labels
        if can_broadcast_categories
        else prepare_small_join_side(join_label_categories(data))
    )
    entries = fanout_join(data.app_events, labels, "app_id", n_tasks=n_tasks)
    joined = fanout_join(
        devices_with_events,
        entries,
        "event_id",
        n_tasks=n_tasks,
        right_skew_from=data.app_events,
    )
    if can_broadcast_categories:
        joined = lookup_join(joined, data.label_categories, "label_id")
    return drop_columns(joined, ["event_id", "app_id", "label_id"])


def sample_devices(data: Dataset, n: int, seed: int) -> DataFrame:
    """Sample `n` training and `n` test devices and materialize them as `split`, `draw` and `device_id`."""
    devices_by_split = {"train": data.train_devices, "test": data.test_devices}

    def sample_split(split: str) -> tuple[str, DataFrame]:
        return split, sample_rows(
            devices_by_split[split].select("device_id"), n, seed=f"{seed} {split}"
        )

    return materialize(
        stack_tables(
            dict(
                map_concurrently(
                    data.train_devices.sparkSession, sample_split, devices_by_split
                )
            ),
            "split",
        )
    )


def filter_dataset_by_devices(data: Dataset, sampled_devices: DataFrame) -> Dataset:
    """Filter the dataset to the sampled devices and all their related rows, preserving referential integrity.

    The result has everything a job needs: the `LINKED_TABLES`, the labels of the devices' apps, all categories
    and the devices' template rows. Tables are loaded lazily.
    """

    def get_join_keys(table_name: str) -> DataFrame:
        if table_name == "app_events":
            return sample.device_events.select("event_id")
        if table_name == "app_labels":
            return sample.app_events.select("app_id")
        splits = {
            "train_devices": ["train"],
            "test_devices": ["test"],
            TEMPLATE: ["test"],
        }.get(table_name, ["train", "test"])
        return sampled_devices.filter(F.col("split").isin(splits)).select("device_id")

    def filter_table(table_name: str) -> DataFrame:
        if table_name == "label_categories":
            return data[table_name]
        keys = get_join_keys(table_name).distinct()
        return materialize(
            select_columns(
                lookup_join(data[table_name], keys, *keys.columns, "inner"),
                data[table_name].columns,
            )
        )

    sample = Dataset(filter_table)
    return sample
