"""Cached NumPy blocks for iterative solvers.

Each pass maps every block to a small partial aggregate, such as a gradient or a histogram, and reduces
the results. This is the only place where the library uses RDDs: a solver may need over a thousand passes,
and RDDs avoid repeating query planning and row conversion on each one.
"""

import contextlib
import functools
import itertools
import math
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from cohortkit.runtime.session import get_shuffle_partitions
from cohortkit.runtime.workspace import (
    enable_checkpoints,
    materialize,
    release_driver_memory,
)

# Pickle task functions by value so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Below this row count, task startup overhead exceeds the task's compute time.
ROWS_PER_TASK = 20_000
# Every pass incurs task startup overhead, so only use more tasks than cores if each gets this many rows.
_ROWS_PER_QUEUED_TASK = 1_000_000

# Partial aggregates of ordered blocks may be collected rather than summed, so keep the block count low.
_BATCHES_PER_ORDERED_BLOCK = 8

# Maximum number of partial aggregates merged in one reduce step; beyond this, use a tree reduction.
_FAN_IN = 32
# Limit the lineage so that recomputing a lost block replays at most this many updates.
_UPDATES_PER_CHECKPOINT = 8
# Fewer passes accumulate too little garbage to justify pausing to release driver memory.
_PASSES_PER_RELEASE = 20

Result = TypeVar("Result")


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric arrays to a matrix with one row per array."""
    matrix = (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(list_array), -1)
    )
    if not np.isfinite(matrix).all():
        raise ValueError(
            "features must not be null, NaN or infinite; add a FillMissing step"
        )
    return matrix


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, (list, tuple)):
        return [_add(*pair) for pair in zip(left, right)]
    return left + right


class CachedBlocks:
    """Cached blocks that spill to disk, and are rebuilt from lineage and checkpoints if an executor is lost."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self._spark = spark
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._levels = math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN))
        self._outdated: list[RDD] = []
        self._n_updates = self._n_passes = 0

    def total(
        self,
        map_fn: Callable[[Any], Any],
        reduce_fn: Callable[[Any, Any], Any] = _add,
        finalize_fn: Callable[[Any], Any] = lambda x: x,
    ) -> Any:
        """Run one map-reduce pass over the blocks. The default `reduce_fn` sums arrays and nested lists of arrays.

        `finalize_fn` extracts what the solver needs from the aggregate. It runs on the executor if there is only
        one partition, and on the driver otherwise.
        """
        partials = self._blocks.map(map_fn)
        if self._levels == 0:
            [result] = partials.mapPartitions(
                lambda items: [finalize_fn(functools.reduce(reduce_fn, items))]
            ).collect()
        else:
            result = finalize_fn(
                partials.reduce(reduce_fn)
                if self._levels == 1
                else partials.treeReduce(reduce_fn, self._levels)
            )
        self._release_outdated()
        self._n_passes += 1
        if self._n_passes % _PASSES_PER_RELEASE == 0:
            release_driver_memory(self._spark)
        return result

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Replace every block with `update_fn(block)`."""
        # The new blocks are evaluated lazily on the next pass, so keep the old ones cached until then.
        self._outdated.append(self._blocks)
        self._blocks = self._blocks.map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            enable_checkpoints(self._spark)
            self._blocks.checkpoint()

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._outdated.append(self._blocks)
        self._release_outdated()

    def _release_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()


def _choose_task_count(df: DataFrame) -> int:
    spark, n_rows = df.sparkSession, df.count()
    max_tasks = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_QUEUED_TASK
    )
    return min(
        math.ceil(n_rows / ROWS_PER_TASK), max_tasks, get_shuffle_partitions(spark)
    )


def run_solver(
    df: DataFrame,
    to_block: Callable[[pa.RecordBatch], Any],
    solver: Callable[[CachedBlocks], Result],
    order_by: Sequence[Column | str] = (),
) -> Result:
    """Convert the Arrow batches of a non-empty DataFrame to cached blocks and run the solver on them.

    Rows are evenly repartitioned into at most one task per `ROWS_PER_TASK` rows, and each pass is a Spark job.
    With `order_by`, every batch holds a contiguous range of the sorted rows.
    """
    batches_per_block = _BATCHES_PER_ORDERED_BLOCK if order_by else 1

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_block)):
            batch = pa.concat_batches(chunk)
            if batch.num_rows:
                yield pa.record_batch({"block": [pickle.dumps(to_block(batch))]})

    # Adaptive query execution sizes partitions by bytes, which is a poor proxy for the cost of many passes.
    input_df = materialize(df)
    n_tasks = _choose_task_count(input_df)
    if order_by:
        input_df = input_df.repartitionByRange(n_tasks, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        input_df = input_df.repartition(n_tasks)
    blocks = input_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )
    with contextlib.closing(CachedBlocks(df.sparkSession, blocks)) as cached_blocks:
        return solver(cached_blocks)
