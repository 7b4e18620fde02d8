"""Persisted tables that are updated incrementally.

Each query replays entire input tables, out of order and with restarts, and returns the persisted result,
which matches the equivalent batch computation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.apps import count_entries_per_event, count_labels_per_app
from cohortkit.features.devices import first_phones, get_training_devices
from cohortkit.features.stores import ActivityStore
from cohortkit.jobs import phone_model
from cohortkit.jobs.rescoring import ScoreStore
from cohortkit.ml.persistence import save_stage
from cohortkit.plans.sql_parts import DEVICE_ACTIVITY_CTE, EVENT_ENTRY_COUNTS_CTE
from cohortkit.runtime.workspace import materialize, new_shared_folder
from cohortkit.sources.dataset import open_dataset
from cohortkit.streaming import ingest, scoring, upserts
from cohortkit.streaming.replay import replay


def feature_table_upsert(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert all events into the device activity table in batches and return the table.

    Batch assignment depends only on the event ID. Rerunning with the same `store_folder` and `n_batches` merges
    only the missing batches.
    """
    data = open_dataset(spark, folder)
    store = ActivityStore(spark, store_folder or new_shared_folder(spark, "activity"))
    entry_counts = materialize(count_entries_per_event(data))
    for batch_index in range(n_batches):
        in_batch = F.pmod(F.xxhash64("event_id"), F.lit(n_batches)) == batch_index
        store.merge_events(
            f"{batch_index + 1} of {n_batches}",
            data.device_events.filter(in_batch),
            entry_counts.filter(in_batch),
        )
    return store.table.read()


FEATURE_TABLE_UPSERT_SQL = f"WITH {DEVICE_ACTIVITY_CTE} SELECT * FROM activity"


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the deduplicated event stream into daily partitions, then count events and distinct devices per day."""
    event_log_folder = new_shared_folder(spark, "event-log")
    replay(
        lambda events: ingest.ingest_events(events, event_log_folder),
        [open_dataset(spark, folder).device_events],
    )
    events_by_day = ingest.read_event_log(spark, event_log_folder).groupBy("event_day")
    return events_by_day.agg(
        F.count("*").alias("n_events"), F.count_distinct("device_id").alias("n_devices")
    )


STREAM_EVENT_INGEST_SQL = """
SELECT event_ts::DATE AS event_day, count(DISTINCT event_id) AS n_events, count(DISTINCT device_id) AS n_devices
FROM device_events GROUP BY ALL"""


def stream_device_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each device's event count and first and last event timestamps from the event stream."""
    table = upserts.device_event_counts_table(
        spark, new_shared_folder(spark, "event-counts")
    )
    events = open_dataset(spark, folder).device_events.select("device_id", "event_ts")
    replay(lambda stream: upserts.count_device_events(stream, table), [events])
    return table.read()


STREAM_DEVICE_EVENT_COUNTS_SQL = """
SELECT device_id, count(*) AS counts, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM device_events WHERE device_id IS NOT NULL GROUP BY device_id"""


def stream_event_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain app counts per event by joining the app event stream to static label counts."""
    data = open_dataset(spark, folder)
    table = upserts.event_app_counts_table(
        spark, new_shared_folder(spark, "app-counts")
    )
    label_counts = count_labels_per_app(data)
    replay(
        lambda stream: upserts.count_event_apps(stream, label_counts, table),
        [data.app_events],
    )
    return table.read()


STREAM_EVENT_APP_COUNTS_SQL = (
    f"WITH {EVENT_ENTRY_COUNTS_CTE} SELECT * FROM event_entries"
)


def stream_device_app_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute app totals per device by joining the event and app streams, regardless of arrival order."""
    data = open_dataset(spark, folder)
    table = upserts.event_pairs_table(spark, new_shared_folder(spark, "event-pairs"))
    inputs = [data.device_events.select("event_id", "device_id"), data.app_events]
    replay(
        lambda events, app_events: upserts.pair_events_with_apps(
            events, app_events, table
        ),
        inputs,
    )
    return upserts.device_app_totals(table.read())


STREAM_DEVICE_APP_TOTALS_SQL = """
SELECT device_id, count(*) AS n_apps, count(*) FILTER (is_installed = 1) AS n_installed,
       count(*) FILTER (is_active = 1) AS n_active
FROM device_events JOIN app_events USING (event_id)
WHERE device_id IS NOT NULL AND app_id IS NOT NULL GROUP BY device_id"""


def stream_first_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each device's first phone row, by `row_ord`, from an out-of-order stream."""
    table = upserts.first_phones_table(spark, new_shared_folder(spark, "first-phones"))
    replay(
        lambda stream: upserts.keep_first_phones(stream, table),
        [open_dataset(spark, folder).device_brands],
    )
    return table.read()


STREAM_FIRST_BRAND_SQL = """
SELECT device_id, row_ord, phone_brand, device_model, count(*) OVER (PARTITION BY device_id) AS n_rows
FROM device_brands QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY row_ord) = 1"""


def stream_score_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then use it to predict class probabilities for a stream of test devices."""
    data = open_dataset(spark, folder)
    model_folder = new_shared_folder(spark, "phone-model")
    scores_folder = new_shared_folder(spark, "scores")
    phones = materialize(first_phones(data))
    save_stage(
        spark, phone_model.train(get_training_devices(data), phones), model_folder
    )
    replay(
        lambda stream: scoring.score_stream(
            stream, phones, model_folder, scores_folder
        ),
        [data.test_devices],
    )
    return scoring.read_scores(spark, scores_folder)


def job_rescore_deliveries(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Ingest the delivered phone and event files and return the updated scores for all known devices."""
    data = open_dataset(spark, folder)
    store = ScoreStore(spark, store_folder or new_shared_folder(spark, "scores"))
    store.start_from(data)
    store.apply_delivery("csv_lines", data.csv_lines)
    return store.read()
