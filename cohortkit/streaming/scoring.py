"""Score a stream of devices with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.jobs.phone_model import score_devices
from cohortkit.ml.persistence import load_stage
from cohortkit.operators.joins import prepare_small_join_side, prefilter_by_batch_keys
from cohortkit.runtime.files import HadoopFileSystem, join_path
from cohortkit.streaming.upserts import for_each_named_batch

_SCORE_SCHEMA = "device_id string, class_name string, probability double"


def score_stream(
    devices: DataFrame, phones: DataFrame, model_folder: str, folder: str
) -> DataStreamWriter:
    """Return a writer that appends each streamed device's class probabilities to `folder` exactly once.

    The model and its category encodings are loaded from `model_folder` at startup, so restarts score consistently.
    `phones` is a static table with one row per device. Only phones for the current batch are encoded and joined.
    """
    model = load_stage(devices.sparkSession, model_folder)
    fs = HadoopFileSystem(devices.sparkSession)

    def write_batch_scores(batch_id: str, batch_df: DataFrame) -> None:
        ids_df = prepare_small_join_side(batch_df.select("device_id"))
        scores = score_devices(
            model, ids_df, prefilter_by_batch_keys(phones, ids_df, "device_id")
        ).drop("class_index")
        fs.publish_once(join_path(folder, batch_id), scores.write.parquet)

    return for_each_named_batch(devices, folder, write_batch_scores)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores from all committed micro-batches."""
    return spark.read.schema(_SCORE_SCHEMA).parquet(folder, recursiveFileLookup=True)
