"""SparkSession creation and recommended configuration."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings improve performance and reduce clutter; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets speed up short Python tasks, but cluster working paths can exceed the socket path length limit.
SINGLE_MACHINE_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def is_single_machine(master: str | None) -> bool:
    """Return whether `master` is a local master URL, with all executors on the driver's machine."""
    return master is not None and master.startswith("local")


def build_session(
    app_name: str = "cohortkit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    conf = SparkConf().setAppName(app_name)
    defaults = RECOMMENDED_SETTINGS | (
        SINGLE_MACHINE_SETTINGS if is_single_machine(master) else {}
    )
    conf.setAll(list((defaults | dict(settings or {})).items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count or the default parallelism, whichever is larger."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)
