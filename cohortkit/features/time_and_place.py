"""Per-device time and location features. Timestamps are used as stored, regardless of the session time zone."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.features.devices import join_feature_blocks
from cohortkit.functions.arithmetic import total

_HOURS = range(24)


def compute_time_features(events: DataFrame) -> DataFrame:
    """Count rows by hour of day (`hour_counts`) and distinct days (`n_days`) per device with timestamped events."""
    daily_counts = (
        events.dropna(subset=["device_id", "event_ts"])
        .select(
            "device_id",
            F.to_date("event_ts").alias("day"),
            F.hour("event_ts").alias("hour"),
        )
        .groupBy("device_id", "day")
        .agg(
            F.array(*(F.count_if(F.col("hour") == hour) for hour in _HOURS)).alias(
                "by_hour"
            )
        )
    )
    hour_counts = F.array(*(total(F.col("by_hour")[hour]) for hour in _HOURS))
    return daily_counts.groupBy("device_id").agg(
        hour_counts.alias("hour_counts"), F.count("*").alias("n_days")
    )


def compute_location_features(events: DataFrame) -> DataFrame:
    """Return the distinct location count and most frequent location for each device with valid coordinates.

    Both coordinates must be finite, and (0, 0) means unknown. Ties are broken by lowest longitude, then latitude.
    """
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    is_valid = (
        (F.abs(longitude) < math.inf)
        & (F.abs(latitude) < math.inf)
        & ((longitude != 0) | (latitude != 0))
    )
    location_counts = (
        events.filter(F.col("device_id").isNotNull() & is_valid)
        .groupBy("device_id", longitude, latitude)
        .count()
    )
    top_location = F.min(F.struct(-F.col("count"), longitude, latitude))
    location_stats = location_counts.groupBy("device_id").agg(
        F.count("*").alias("n_places"), top_location.alias("usual")
    )
    coordinates = (
        F.col("usual")[name].alias(f"usual_{name}")
        for name in ("longitude", "latitude")
    )
    return location_stats.select("device_id", "n_places", *coordinates)


def add_time_and_location_features(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Join time and location features to `devices`. Devices without events get zero counts and null coordinates."""
    features = join_feature_blocks(
        devices, compute_time_features(events), compute_location_features(events)
    ).fillna(0, ["n_days", "n_places"])
    return features.withColumn(
        "hour_counts", F.coalesce("hour_counts", F.array_repeat(F.lit(0), len(_HOURS)))
    )
