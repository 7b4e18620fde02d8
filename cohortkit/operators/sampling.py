"""Deterministic, exact-size sampling that depends only on the seed and the data."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.names import column

ROWS_PER_BUCKET = 100_000
MIN_BUCKETS, MAX_BUCKETS = 1 << 10, 1 << 20
MAX_SAMPLE_SIZE = 1_000_000


def sample_rows(df: DataFrame, n: int, seed: int | str = 0) -> DataFrame:
    """Sample `n` rows without replacement, or all if there are fewer, numbered from 1 in `draw`.

    Sampling is uniform, and duplicates count as separate rows. Rows are logically ordered by the hash
    bucket of their values, then by the values themselves, and `n` random positions are drawn from that
    order. Bucket counts map each position to a bucket, so only the selected buckets are shuffled, and
    duplicates are aggregated into counts rather than shuffled individually.
    """
    if not 0 <= n <= MAX_SAMPLE_SIZE:
        raise ValueError(
            f"n must be between 0 and {MAX_SAMPLE_SIZE}; use DataFrame.sample for more"
        )
    data_cols = [column(name) for name in df.columns]
    n_rows = df.count()
    n_buckets = min(max(n_rows // ROWS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*data_cols), F.lit(n_buckets))
    )

    positions = random.Random(seed).sample(range(n_rows), min(n, n_rows))
    positions_df = F.broadcast(_map_positions_to_buckets(bucketed_df, positions))
    bucket_window = Window.partitionBy("_bucket").orderBy(*data_cols)
    distinct_df = (
        bucketed_df.join(positions_df, "_bucket", "left_semi")
        .groupBy("_bucket", *data_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_end", F.sum("_copies").over(bucket_window))
    )
    is_sampled = F.col("_place").between(
        F.col("_end") - F.col("_copies"), F.col("_end") - 1
    )
    return (
        distinct_df.join(positions_df, "_bucket")
        .filter(is_sampled)
        .select("draw", *data_cols)
    )


def _map_positions_to_buckets(
    bucketed_df: DataFrame, positions: list[int]
) -> DataFrame:
    """Map each global position to its `draw` number, its bucket and its offset within that bucket."""
    bucket_counts = bucketed_df.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    sizes = bucket_counts["count"].to_numpy()
    end_offsets = np.cumsum(sizes)
    bucket_indexes = np.searchsorted(end_offsets, positions, side="right")
    locations = {
        "draw": np.arange(1, len(positions) + 1, dtype=np.int32),
        "_bucket": bucket_counts["_bucket"].to_numpy()[bucket_indexes],
        "_place": np.array(positions, dtype=np.int64)
        - (end_offsets - sizes)[bucket_indexes],
    }
    return bucketed_df.sparkSession.createDataFrame(pa.table(locations))
