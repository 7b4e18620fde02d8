"""Persistent per-device tables that are updated incrementally as deliveries arrive."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.apps import aggregate_by_device
from cohortkit.features.devices import PHONE_COLUMNS
from cohortkit.operators.aggregates import count_by_key, first_per_key
from cohortkit.operators.joins import prefilter_by_batch_keys
from cohortkit.runtime.files import HadoopFileSystem, join_path
from cohortkit.runtime.workspace import materialize
from cohortkit.sources.deliveries import ScanResult, scan_typed
from cohortkit.sources.keyed_table import KeyedTable, keep_stored
from cohortkit.sources.schemas import FEED_SCHEMAS

INITIAL_BATCH_ID = "starting table"


def get_delivery_batch_id(delivery: str) -> str:
    """Return the batch id used to merge a named delivery."""
    return f"delivery {delivery}"


class _DeliveryStore(ABC):
    """Base class for stores that ingest CSV deliveries and quarantine rejected lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark)
        self._folder = folder

    @abstractmethod
    def scan(self, lines: DataFrame) -> ScanResult:
        """Parse and validate CSV lines, splitting them into accepted rows and rejected lines."""

    def quarantine_folder(self, delivery: str) -> str:
        """Return the quarantine path for a delivery's rejected lines."""
        return join_path(self._folder, "quarantine", delivery)

    def _accept(self, delivery: str, lines: DataFrame) -> DataFrame:
        scan_result = self.scan(lines)
        self._files.publish_once(
            self.quarantine_folder(delivery), scan_result.quarantine
        )
        return scan_result.accepted


class PhoneStore(_DeliveryStore):
    """Stores the first phone record received for each device, with its source in `origin`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "device_id string, phone_brand string, device_model string, origin string"
        )
        self.table = KeyedTable(
            spark,
            folder,
            schema,
            dict.fromkeys([*PHONE_COLUMNS, "origin"], keep_stored),
        )

    def start_from(self, device_brands: DataFrame) -> bool:
        """Initialize the store from a phone table. Returns False if already initialized."""
        return self._merge(INITIAL_BATCH_ID, device_brands, origin="table")

    def scan(self, lines: DataFrame) -> ScanResult:
        """Parse phone CSV lines, rejecting those that are malformed or have no `device_id`."""
        return scan_typed(lines, FEED_SCHEMAS["brands"], required=["device_id"])

    def merge_delivery(self, delivery: str, lines: DataFrame) -> bool:
        """Insert new devices from a named CSV delivery. Returns False if already merged."""
        if self.table.has_merged(get_delivery_batch_id(delivery)):
            return False
        return self._merge(
            get_delivery_batch_id(delivery),
            self._accept(delivery, lines),
            origin="feed",
        )

    def _merge(self, batch_id: str, phones: DataFrame, origin: str) -> bool:
        first_rows = first_per_key(phones, "device_id", "row_ord")
        return self.table.merge(
            batch_id, first_rows.withColumn("origin", F.lit(origin))
        )


class EventCountStore(_DeliveryStore):
    """Stores event `counts` per device, and tracks `seen` event ids to deduplicate across deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        seen_path = join_path(folder, "seen")
        counts_path = join_path(folder, "counts")
        self.seen = KeyedTable(
            spark, seen_path, "event_id bigint, batch string", {"batch": keep_stored}
        )
        self.counts = KeyedTable(
            spark, counts_path, "device_id string, counts bigint", {"counts": F.sum}
        )

    def start_from(self, device_events: DataFrame) -> bool:
        """Initialize the store from an event table, counting duplicates too. Returns False if already initialized."""
        self.seen.merge(
            INITIAL_BATCH_ID, device_events.withColumn("batch", F.lit(INITIAL_BATCH_ID))
        )
        return self.counts.merge(
            INITIAL_BATCH_ID,
            count_by_key(device_events, "device_id", "event_id", "counts"),
        )

    def scan(self, lines: DataFrame) -> ScanResult:
        """Parse `event_id` and `device_id`, rejecting lines that are malformed or lack either. Ignore other fields."""
        return scan_typed(
            lines, FEED_SCHEMAS["events"][:2], required=["event_id", "device_id"]
        )

    def merge_delivery(self, delivery: str, lines: DataFrame) -> bool:
        """Count each new event once, attributed to the device on its first line. Returns False if already merged."""
        batch_id = get_delivery_batch_id(delivery)
        if self.counts.has_merged(batch_id):
            return False
        events = materialize(
            first_per_key(self._accept(delivery, lines), "event_id", "row_ord")
        )
        self.seen.merge(batch_id, events.withColumn("batch", F.lit(batch_id)))
        new_events = events.join(
            self.seen.read(needed_by=events).filter(F.col("batch") == batch_id),
            "event_id",
            "left_semi",
        )
        return self.counts.merge(
            batch_id, count_by_key(new_events, "device_id", "event_id", "counts")
        )


class ActivityStore:
    """Stores each device's event row count (`counts`), entry count (`appcounts1`) and `last_event_ts`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "device_id string, counts bigint, appcounts1 bigint, last_event_ts timestamp_ntz"
        merge_rules = {"counts": F.sum, "appcounts1": F.sum, "last_event_ts": F.max}
        self.table = KeyedTable(spark, folder, schema, merge_rules)

    def merge_events(
        self, batch_id: str, events: DataFrame, entry_counts: DataFrame
    ) -> bool:
        """Upsert totals from a batch of events, which may arrive out of order. Returns False if already merged.

        `entry_counts` is the result of `apps.count_entries_per_event` and must cover the batch's events.
        """
        totals = aggregate_by_device(
            events,
            prefilter_by_batch_keys(entry_counts, events, "event_id"),
            {"appcounts1": "appcounts"},
        )
        return self.table.merge(batch_id, totals)
