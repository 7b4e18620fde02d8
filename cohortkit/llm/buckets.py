"""Grouping and self-joins on hash buckets, using bounded blocks to handle skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.llm.arrays import (
    concat_ranges,
    get_run_bounds,
    flag_run_starts,
    slices_by_weight,
)
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime.workspace import materialize

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
Verifier = Callable[[pa.RecordBatch, Pairs], pa.RecordBatch]

_PAIRS_PER_BATCH = 1 << 16
# A tile pairs a block with itself, or a lower-numbered block with a higher-numbered one.
_BOTH_SIDES, _LOWER_SIDE, _HIGHER_SIDE = 0, 1, 2


def drop_singleton_buckets(entries: DataFrame, block_size: int) -> DataFrame:
    """Drop single-entry buckets and add `n_blocks`, the number of `block_size` blocks that each `bucket` needs."""
    return lookup_join(
        entries, _find_buckets_larger_than(entries, 1, block_size), "bucket", "inner"
    )


def _find_buckets_larger_than(
    entries: DataFrame, size_threshold: int, block_size: int
) -> DataFrame:
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    large_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > size_threshold)
    )
    return materialize(
        large_buckets.select(
            "bucket", F.ceil(F.col("count") / block_size).cast("int").alias("n_blocks")
        )
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    batch_rows: int,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to sorted batches of about `batch_rows` rows, without splitting a group of the numeric `keys`.

    Unlike `applyInArrow`, this lets one vectorized call process thousands of small groups. The caller
    must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            group_starts = np.flatnonzero(
                flag_run_starts(*(pending[key].to_numpy() for key in keys))
            )
            offset = 0
            while (
                split_idx := np.searchsorted(group_starts, offset + batch_rows)
            ) < len(group_starts):
                yield from func(pending.slice(offset, group_starts[split_idx] - offset))
                offset = group_starts[split_idx]
            pending = pending.slice(offset)
        if pending is not None and pending.num_rows:
            yield from func(pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *then_by)
        .mapInArrow(process_partition, schema)
    )


def join_within_buckets(
    entries: DataFrame, verify: Verifier, schema: str, block_size: int
) -> DataFrame:
    """Self-join (`bucket`, `node`) entries on the bucket and reduce the candidate pairs with `verify` in each task.

    `verify` receives a batch of entries and chunks of row index pairs. It sees each pair once per
    shared bucket. Candidate pairs are never materialized as DataFrame rows.

    A bucket with more than `block_size` entries is split into blocks, and each pair of blocks is processed as a
    separate tile. This bounds memory and distributes the work across the cluster without skipping any pair.
    """
    # These rows are narrow, so keeping singletons is cheaper than filtering them out. Large corpora have few anyway.
    sized_entries = lookup_join(
        entries, _find_buckets_larger_than(entries, block_size, block_size), "bucket"
    ).fillna(1, "n_blocks")
    return _verify_in_tiles(sized_entries, verify, schema)


def verify_unique_pairs(
    entries: DataFrame,
    payloads: DataFrame,
    verify: Verifier,
    schema: str,
    block_size: int,
) -> DataFrame:
    """Like `join_within_buckets`, for nodes with large `payloads`. `verify` sees each pair once across all buckets.

    Payloads are shuffled only to non-singleton buckets, and buckets with identical node sets are deduplicated.
    The caller must ensure that the number of buckets per node is bounded.
    """
    candidate_entries = materialize(drop_singleton_buckets(entries, block_size))
    member_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in range(2)]
    bucket_signatures = candidate_entries.groupBy("bucket").agg(
        F.struct(*member_hashes).alias("members")
    )
    distinct_buckets = materialize(
        bucket_signatures.groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    sorted_buckets = F.sort_array(F.collect_set(F.struct("bucket", "n_blocks"))).alias(
        "places"
    )
    buckets_by_node = materialize(
        lookup_join(candidate_entries, distinct_buckets, "bucket", "inner")
        .groupBy("node")
        .agg(sorted_buckets)
    )

    bucketed_payloads = payloads.join(buckets_by_node, "node").select(
        "*", F.posexplode("places").alias("n_earlier", "place")
    )
    earlier_buckets = F.slice("places.bucket", 1, F.col("n_earlier")).alias("earlier")

    def verify_deduplicated_pairs(
        batch: pa.RecordBatch, pairs: Pairs
    ) -> pa.RecordBatch:
        return verify(batch, _deduplicate_pairs(batch, pairs))

    return _verify_in_tiles(
        bucketed_payloads.select(*payloads.columns, "place.*", earlier_buckets),
        verify_deduplicated_pairs,
        schema,
    )


def _verify_in_tiles(entries: DataFrame, verify: Verifier, schema: str) -> DataFrame:
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    other_block = F.col("other_block")
    tiles = entries.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    ).withColumns(
        {
            "tile": F.least(block, other_block) * F.col("n_blocks")
            + F.greatest(block, other_block),
            "side": F.when(block == other_block, _BOTH_SIDES)
            .when(block < other_block, _LOWER_SIDE)
            .otherwise(_HIGHER_SIDE),
        }
    )

    def verify_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield verify(batch, _generate_tile_pairs(batch))

    tiles = tiles.drop("other_block", "n_blocks")
    return map_groups(
        tiles,
        ["bucket", "tile"],
        verify_tiles,
        schema,
        batch_rows=8192,
        then_by=["side"],
    )


def _generate_tile_pairs(batch: pa.RecordBatch) -> Pairs:
    bucket, tile, side = (batch[name].to_numpy() for name in ("bucket", "tile", "side"))
    row_idx = np.arange(batch.num_rows)
    _, tile_end = get_run_bounds(flag_run_starts(bucket, tile))
    _, side_end = get_run_bounds(flag_run_starts(bucket, tile, side))
    right_start = np.where(side == _BOTH_SIDES, row_idx + 1, side_end)
    n_pairs = tile_end - right_start
    for chunk in slices_by_weight(n_pairs, _PAIRS_PER_BATCH):
        yield np.repeat(row_idx[chunk], n_pairs[chunk]), concat_ranges(
            right_start[chunk], n_pairs[chunk]
        )


def _deduplicate_pairs(batch: pa.RecordBatch, pairs: Pairs) -> Pairs:
    """Yield only the pairs whose rows have no `earlier` bucket in common."""
    bitmasks = _build_earlier_bucket_bitmasks(batch)
    for left, right in pairs:
        for bitmask in bitmasks:
            is_new = (bitmask[left] & bitmask[right]) == 0
            left, right = left[is_new], right[is_new]
        yield left, right


def _build_earlier_bucket_bitmasks(batch: pa.RecordBatch) -> np.ndarray:
    """Build bitmasks, indexed by 64-bit word and row, of the `earlier` buckets each row shares within its tile.

    Bits are assigned per tile, largest buckets first, so that the first word eliminates most duplicate pairs.
    """
    row_idx = np.repeat(
        np.arange(batch.num_rows), batch["earlier"].value_lengths().to_numpy()
    )
    tile = np.cumsum(
        flag_run_starts(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
    )[row_idx]
    bucket = batch["earlier"].flatten().dictionary_encode().indices.to_numpy()
    group_keys, group_idx, group_sizes = np.unique(
        tile << 32 | bucket, return_inverse=True, return_counts=True
    )
    group_tiles = group_keys >> 32
    rank = np.argsort(np.lexsort((-group_sizes, group_tiles))) - np.searchsorted(
        group_tiles, group_tiles
    )

    is_shared = group_sizes[group_idx] > 1
    word, bit = np.divmod(rank[group_idx[is_shared]], 64)
    bitmasks = np.zeros((word.max(initial=-1) + 1, batch.num_rows), np.int64)
    np.bitwise_or.at(bitmasks, (word, row_idx[is_shared]), 1 << bit)
    return bitmasks
