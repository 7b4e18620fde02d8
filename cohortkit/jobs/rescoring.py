"""Incremental updates to stored scores as phone and event files arrive, without retraining the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.devices import (
    PHONE_COLUMNS,
    get_training_devices,
    join_feature_blocks,
)
from cohortkit.features.stores import (
    INITIAL_BATCH_ID,
    EventCountStore,
    PhoneStore,
    get_delivery_batch_id,
)
from cohortkit.jobs import phone_model
from cohortkit.ml.classifier import explode_by_class
from cohortkit.ml.compose import ChainModel
from cohortkit.ml.persistence import is_saved, load_stage, save_stage
from cohortkit.operators.columns import filter_equals, union_all
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.files import join_path
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.dataset import Dataset
from cohortkit.sources.keyed_table import KeyedTable, keep_latest

_FEATURES = [*PHONE_COLUMNS, "counts"]
_SCORE_SCHEMA = """device_id string, features struct<phone_brand: bigint, device_model: bigint, counts: bigint>,
    probability array<double>, status string, batch string"""


class ScoreStore:
    """Folder-backed store for the model, phones, event counts, and each known device's features and scores.

    A device is known if it is in the train or test list or has a phone record. Each step is committed on completion
    and scores are written last, so an interrupted call is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._model_folder = join_path(folder, "model")
        self.phones = PhoneStore(spark, join_path(folder, "phones"))
        self.events = EventCountStore(spark, join_path(folder, "events"))
        merge_rules = dict.fromkeys(
            ["features", "probability", "status", "batch"], keep_latest
        )
        self.scores = KeyedTable(
            spark, join_path(folder, "scores"), _SCORE_SCHEMA, merge_rules
        )

    def start_from(self, data: Dataset) -> bool:
        """Train on encoded phones and event counts, and score all known devices. Return False if already initialized."""
        if self.scores.has_merged(INITIAL_BATCH_ID):
            return False
        source_by_store = {
            self.phones: data.device_brands,
            self.events: data.device_events,
        }
        map_concurrently(
            self._spark,
            lambda store: store.start_from(source_by_store[store]),
            source_by_store,
        )
        phones = self.phones.table.read().drop("origin")
        event_counts = self.events.counts.read()
        if not is_saved(self._spark, self._model_folder):
            save_stage(
                self._spark,
                phone_model.train(get_training_devices(data), phones, event_counts),
                self._model_folder,
            )

        model = load_stage(self._spark, self._model_folder)
        known_ids = union_all(
            df.select("device_id")
            for df in (data.train_devices, data.test_devices, phones)
        )
        devices = _join_features(model, known_ids.distinct(), phones, event_counts)
        return self._score(
            INITIAL_BATCH_ID, model, devices.withColumn("status", F.lit("new"))
        )

    def apply_delivery(self, delivery_name: str, lines: DataFrame) -> bool:
        """Ingest CSV lines from the 'brands' and 'events' feeds, and score only new and changed devices.

        Returns False if a delivery with this name was already applied. Rejected lines are written to the quarantine
        folders of `phones` and `events`.
        """
        if self.scores.has_merged(get_delivery_batch_id(delivery_name)):
            return False
        model = load_stage(self._spark, self._model_folder)
        feed_by_store = {self.phones: "brands", self.events: "events"}

        def merge_feed(store: PhoneStore | EventCountStore) -> DataFrame:
            feed_lines = filter_equals(lines, {"feed": feed_by_store[store]})
            store.merge_delivery(delivery_name, feed_lines)
            return store.scan(feed_lines).accepted.select("device_id")

        affected_ids = materialize(
            union_all(
                map_concurrently(self._spark, merge_feed, feed_by_store)
            ).distinct()
        )
        phones = self.phones.table.read(needed_by=affected_ids)
        event_counts = self.events.counts.read(needed_by=affected_ids)
        previous_features = self.scores.read(needed_by=affected_ids).select(
            "device_id", F.col("features").alias("before")
        )
        devices = join_feature_blocks(
            _join_features(model, affected_ids, phones, event_counts), previous_features
        )
        is_new = F.col("before").isNull() & F.col("origin").isNotNull()
        status = F.when(is_new, "new").when(
            F.col("before") != F.col("features"), "changed"
        )
        devices_to_score = devices.withColumn("status", status).dropna(subset="status")
        return self._score(
            get_delivery_batch_id(delivery_name), model, devices_to_score
        )

    def read(self) -> DataFrame:
        """Return one row per device and class. `status` reflects the latest delivery: 'new', 'changed' or 'same'."""
        status = F.when(
            F.col("batch") == self.scores.last_batch(), F.col("status")
        ).otherwise("same")
        class_scores = explode_by_class(
            self.scores.read(), load_stage(self._spark, self._model_folder).classes
        )
        return class_scores.select(
            "device_id",
            "class_name",
            status.alias("status"),
            "features.counts",
            "probability",
        )

    def _score(self, batch_id: str, model: ChainModel, devices: DataFrame) -> bool:
        inputs = devices.select(
            "device_id", F.struct("features", "status").alias("_stored"), "features.*"
        )
        predictions = (
            model["classifier"]
            .transform(inputs)
            .select("device_id", "probability", "_stored.*")
        )
        return self.scores.merge(
            batch_id, predictions.withColumn("batch", F.lit(batch_id))
        )


def _join_features(
    model: ChainModel, devices: DataFrame, phones: DataFrame, event_counts: DataFrame
) -> DataFrame:
    joined = join_feature_blocks(
        devices, model["codes"].transform(phones), event_counts
    )
    return joined.fillna(-1, _FEATURES).withColumn("features", F.struct(*_FEATURES))
