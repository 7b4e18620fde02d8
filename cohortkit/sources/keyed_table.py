"""A Parquet-backed table with one row per key and exactly-once batch upserts."""

import hashlib
import re
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cohortkit.operators.columns import create_small_dataframe
from cohortkit.operators.joins import prefilter_by_batch_keys
from cohortkit.runtime.files import HadoopFileSystem, join_path, unique_name

MergeRule = Callable[[str], Column]
"""Maps a column name to the aggregate that merges its values, such as `F.sum`. Must be associative."""

_VERSION = "_version"
_COMMIT_NAME = re.compile(r"(\d+)\.json")


def keep_stored(name: str) -> Column:
    """Merge rule that keeps the existing value. The batch must have one row per key."""
    return F.min_by(name, _VERSION)


def keep_latest(name: str) -> Column:
    """Merge rule that overwrites the existing value. The batch must have one row per key."""
    return F.max_by(name, _VERSION)


def min_by_rule(order_col: str) -> MergeRule:
    """Return a merge rule that takes the value from the row with the lowest `order_col`, even if the value is null."""
    return lambda name: F.min_by(name, order_col)


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version: the last merged batch ID and the row count of each part, oldest first."""

    version: int
    batch_id: str | None
    parts: dict[str, int]


class KeyedTable:
    """A plain Parquet table that supports upserts from a single writer and any number of concurrent readers.

    A merge aggregates its batch to one row per key, writes only those rows as a new part, and then publishes a
    small commit file listing the parts. Changes are invisible until that file exists, so a failure at any point
    neither loses nor duplicates data. Parts are merged on read using the same rules.

    Args:
        schema: the schema as a DDL string; the first column is the key.
        rules: the merge rule for each non-key column.
        max_parts: the part count above which a merge also compacts the newest parts. An older part is
            rewritten only once the newer parts total at least half its row count, so each row is rewritten
            a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        rules: Mapping[str, MergeRule],
        max_parts: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = DataType.fromDDL(schema)
        self._key = self.schema.names[0]
        self._rules = rules
        self._max_parts = max_parts
        self._files = HadoopFileSystem(spark)
        matches = (
            _COMMIT_NAME.fullmatch(name)
            for name in self._files.names(join_path(folder, "commits"))
        )
        self._known_version = max(
            (int(match[1]) for match in matches if match), default=0
        )

    def read(self, needed_by: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges.

        If `needed_by` is given, keys absent from it may be filtered out to avoid aggregating them.
        """
        parts = list(self._latest().parts)
        df = self._read_parts(parts)
        if needed_by is not None:
            df = prefilter_by_batch_keys(df, needed_by, self._key)
        return self._folded(df) if len(parts) > 1 else df.drop(_VERSION)

    def last_batch(self) -> str | None:
        """Return the ID of the most recently merged batch."""
        return self._latest().batch_id

    def has_merged(self, batch_id: str) -> bool:
        """Return whether the batch has already been merged."""
        return self.last_batch() == batch_id or self._files.exists(
            self._receipt(batch_id)
        )

    def merge(self, batch_id: str, batch_df: DataFrame) -> bool:
        """Upsert a batch. Return False without writing if `batch_id` has already been merged."""
        if self.has_merged(batch_id):
            return False
        previous = self._latest()
        version = previous.version + 1
        parts = previous.parts | self._write_part(
            batch_df.withColumn(_VERSION, F.lit(version)), version
        )
        if len(parts) > self._max_parts:
            sizes = list(parts.values())
            compaction_candidates = (
                i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
            )
            parts = self._compacted(
                parts, next(compaction_candidates, len(parts)), version
            )
        self._publish(previous, _Commit(version, batch_id, parts))
        return True

    def compact(self) -> None:
        """Compact all parts into one so that reads need no shuffle."""
        previous = self._latest()
        if len(previous.parts) > 1:
            version = previous.version + 1
            self._publish(
                previous,
                _Commit(
                    version,
                    previous.batch_id,
                    self._compacted(previous.parts, 0, version),
                ),
            )

    def superseded_folders(self) -> list[str]:
        """List data folders unreferenced by the current version, for a retention job to delete between merges."""
        active_parts = self._latest().parts
        data_path = join_path(self.folder, "data")
        return [
            join_path(data_path, name)
            for name in self._files.names(data_path)
            if name not in active_parts
        ]

    def _folded(self, df: DataFrame) -> DataFrame:
        key = F.col(self._key).cast(self.schema[0].dataType).alias(self._key)
        aggs = (
            self._rules[field.name](field.name).cast(field.dataType).alias(field.name)
            for field in self.schema[1:]
        )
        return df.groupBy(key).agg(*aggs)

    def _compacted(
        self, parts: dict[str, int], start_index: int, version: int
    ) -> dict[str, int]:
        """Compact the parts from `start_index` onward into one and return the updated parts."""
        retained = list(parts)[:start_index]
        to_compact = list(parts)[start_index:]
        if len(to_compact) < 2:
            return parts
        return {name: parts[name] for name in retained} | self._write_part(
            self._read_parts(to_compact), version
        )

    def _write_part(self, df: DataFrame, version: int) -> dict[str, int]:
        name = unique_name("part")
        part_df = self._folded(df).withColumn(_VERSION, F.lit(version).cast("long"))
        part_df.write.parquet(join_path(self.folder, "data", name))
        return {name: self._read_parts([name]).count()}

    def _read_parts(self, names: list[str]) -> DataFrame:
        schema = f"{self.schema.toDDL()}, {_VERSION} long"
        if not names:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.folder, "data", name) for name in names)
        )

    def _latest(self) -> _Commit:
        while self._files.exists(self._commit_path(self._known_version + 1)):
            self._known_version += 1
        if self._known_version == 0:
            return _Commit(version=0, batch_id=None, parts={})
        return _Commit(**self._files.read_json(self._commit_path(self._known_version)))

    def _publish(self, previous: _Commit, commit: _Commit) -> None:
        # Only the latest commit is checked for its batch ID, so write a receipt for that batch before superseding it.
        if previous.version and not self._files.exists(
            self._receipt(previous.batch_id)
        ):
            self._files.publish_json(
                self._receipt(previous.batch_id), {"batch_id": previous.batch_id}
            )
        self._files.publish_json(self._commit_path(commit.version), asdict(commit))

    def _commit_path(self, version: int) -> str:
        return join_path(self.folder, "commits", f"{version:010d}.json")

    def _receipt(self, batch_id: str) -> str:
        return join_path(
            self.folder, "receipts", hashlib.sha256(batch_id.encode()).hexdigest()
        )
