"""Mix data sources into a single training order with time-varying weights.

Training time runs from 0 to 1. A source's schedule lists its weights at evenly spaced times, linearly interpolated.
The integral of the schedule determines the source's target word count, and the cumulative integral determines how
many of those words should be consumed by a given time. Inverting this CDF assigns a time to each document, and a
range sort by time assigns the positions.

Uses only built-in Spark functions, and plans on narrow rows that exclude the text column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.expressions import indices, let, word_count
from cohortkit.llm.rows import row_key, make_unique_column_name
from cohortkit.operators.ordering import add_row_index
from cohortkit.runtime.session import get_shuffle_partitions
from cohortkit.runtime.workspace import materialize

Schedule = Sequence[float]

# A document is long if it exceeds this fraction of its source, so each source has fewer than 100 long documents.
_LONG_DOCUMENT_FRACTION = 0.01


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `schedules` is either a mapping keyed by source name, or a list assigned round-robin to the sources in code
    point order (nulls last).

    A single-weight schedule is constant, and sources without a schedule are excluded. The total word budget is
    `budget` times the corpus size. Each source is capped at `max_epochs` times its own size; the excess is
    redistributed by weight.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.schedules or any(
            len(schedule) == 0 or min(schedule) < 0 for schedule in self._listed()
        ):
            raise ValueError(
                "there must be schedules, each with at least one weight and no negative one"
            )
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs must be at least 1"
            )

    def _listed(self) -> list[Schedule]:
        return list(
            self.schedules.values()
            if isinstance(self.schedules, Mapping)
            else self.schedules
        )

    def schedule_of(self, source: Column, rank: Column) -> Column:
        """Return a source's `weights` and the cumulative integral of its schedule at each weight as `demand`."""
        schedule_array = F.array(*map(_integrate_schedule, [*self._listed(), [0]]))
        if not isinstance(self.schedules, Mapping):
            return schedule_array[rank % len(self.schedules)]
        index_exprs = (
            F.when(source.eqNullSafe(name), index)
            for index, name in enumerate(self.schedules)
        )
        return schedule_array[F.coalesce(*index_exprs, F.lit(len(self.schedules)))]


@dataclass(frozen=True)
class Curriculum:
    """A planned training order.

    `documents` has one row per input row: a unique `serial`, `key`, `source`, `size`, `source_size` and `target`.
    `sequence` has one row per document occurrence: `serial`, `key`, `epoch`, `time` and the zero-based `position`.
    """

    documents: DataFrame
    sequence: DataFrame


def plan_curriculum(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Curriculum:
    """Plan how often and when each document is sampled. Sizes are measured in words.

    Each epoch iterates over a source's documents in seeded hash order, and a document is included in full if its
    midpoint falls before the target. A long document that would overshoot is skipped so that later ones can fill
    the gap. Each source therefore ends within half a document (usually a short one) of its target, and the result
    is deterministic regardless of input partitioning.

    Null and empty texts have size 0 and are never sampled. Null is a valid source. Ids may be null or non-unique,
    and duplicate rows count as separate documents. Ties in time are broken by id. Other columns are ignored, and
    empty input returns empty DataFrames.
    """
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("serial"),
        row_key(id_col, source_col, text_col).alias("key"),
        # Wrap the source in a struct to get a null-safe join key.
        F.struct(column(source_col).alias("name")).alias("source"),
        word_count(column(text_col)).alias("size"),
    )
    sort_hash = F.xxhash64("key", F.lit(config.seed))
    # Slice each source by hash range so that even very large sources are summed across multiple tasks.
    slice_bits = (8 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    hashed = materialize(doc_sizes).withColumns(
        {"draw": sort_hash, "slice": F.shiftright(sort_hash, 64 - slice_bits)}
    )

    slices = hashed.groupBy("source", "slice").agg(
        F.sum("size").alias("size"), F.max("size").alias("longest")
    )
    slices = materialize(
        slices.withColumn(
            "slice_start", _exclusive_cumsum("size", ["source"], ["slice"])
        )
    )
    sources = materialize(
        _allocate_source_targets(
            slices.groupBy("source").agg(F.sum("size").alias("source_size")), config
        )
    )
    start = F.col("slice_start") + _exclusive_cumsum(
        "size", ["source", "slice"], ["draw", "key", "serial"]
    )
    slices = slices.drop("size").join(sources, "source")
    with_targets = hashed.join(slices, ["source", "slice"])
    long_cutoff = _LONG_DOCUMENT_FRACTION * F.col("source_size")
    long_docs = (
        with_targets.filter(F.col("longest") > long_cutoff)
        .withColumn("start", start)
        .filter(F.col("size") > long_cutoff)
    )
    slices = slices.join(
        materialize(_find_skipped_documents(long_docs)), "source", "left"
    )
    with_offsets = hashed.join(slices, ["source", "slice"]).withColumn("start", start)

    midpoint = _source_word_offset() + F.col("size") / 2
    doc_epochs = with_offsets.filter("size > 0").withColumn(
        "epoch", F.explode(indices(F.lit(config.max_epochs)))
    )
    scheduled = doc_epochs.filter(midpoint < F.col("target")).select(
        "serial",
        "key",
        "epoch",
        _invert_schedule_cdf(midpoint / F.col("target"), F.col("schedule")).alias(
            "time"
        ),
    )
    documents = with_targets.select(
        "serial",
        "key",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
    )
    return Curriculum(
        documents,
        add_row_index(
            materialize(scheduled), ["time", "key", "epoch", "serial"], "position"
        ),
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the documents in `plan_curriculum` order, one row per occurrence, with all their columns.

    Adds `position`, `epoch` and `time`, replacing any existing columns with those names. Among rows with the same
    id, source and text, one arbitrary row supplies the remaining columns for all of them.
    """
    plan_cols = ["position", "epoch", "time"]
    key_col = make_unique_column_name(docs, "key")
    sequence = plan_curriculum(
        docs, config, id_col, text_col, source_col
    ).sequence.select(F.col("key").alias(key_col), *plan_cols)
    deduped = (
        docs.withColumn(key_col, row_key(id_col, source_col, text_col))
        .drop(*plan_cols)
        .dropDuplicates([key_col])
    )
    return deduped.join(sequence, key_col).drop(key_col).orderBy("position")


def _exclusive_cumsum(
    value_col: str, partition_by: list[str], order_by: list[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _total_size(documents: Column) -> Column:
    return F.aggregate(
        documents,
        F.lit(0).cast("long"),
        lambda total, document: total + document["size"],
    )


def _find_skipped_documents(long_docs: DataFrame) -> DataFrame:
    """Return, per source, the `start` and `size` of the long documents `skipped` in its final, partial epoch.

    A document is skipped if it would overshoot the target by more than all later documents would undershoot it.
    """

    def skip_if_overshoots(skipped: Column, document: Column) -> Column:
        gap = (
            F.col("target") % F.col("source_size")
            - document["start"]
            + _total_size(skipped)
        )
        words_after = F.col("source_size") - document["start"] - document["size"]
        overshoots = (gap > 0) & (
            document["size"] - gap > F.greatest(gap - words_after, F.lit(0))
        )
        return F.when(overshoots, F.array_append(skipped, document)).otherwise(skipped)

    sorted_docs = F.sort_array(F.collect_list(F.struct("start", "size"))).alias("long")
    by_source = long_docs.groupBy("source", "source_size", "target").agg(sorted_docs)
    return by_source.select(
        "source",
        F.aggregate("long", F.slice("long", 1, 0), skip_if_overshoots).alias("skipped"),
    )


def _source_word_offset() -> Column:
    """Return the source's cumulative word count before a document in an `epoch`, or null if that epoch skips it."""
    start = F.col("start")
    source_size = F.col("source_size")
    is_partial_epoch = (F.col("epoch") + 1) * source_size > F.col("target")
    skipped = F.coalesce(F.when(is_partial_epoch, F.col("skipped")), F.array())
    adjusted_start = start - _total_size(
        F.filter(skipped, lambda document: document["start"] < start)
    )
    return F.when(
        ~F.array_contains(skipped["start"], start),
        F.col("epoch") * source_size + adjusted_start,
    )


def _integrate_schedule(schedule: Schedule) -> Column:
    weights = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    cumulative = [0.0]
    for start_weight, end_weight in zip(weights, weights[1:]):
        cumulative.append(
            cumulative[-1] + (start_weight + end_weight) / 2 / (len(weights) - 1)
        )
    return F.struct(F.lit(weights).alias("weights"), F.lit(cumulative).alias("demand"))


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling. The unpartitioned windows only process one row per source.

    Sources saturate in order of limit / weight. Treating a prefix of them as saturated gives a level (words per unit
    of weight) for the rest that never exceeds the true level, and equals it for the correct prefix.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source.name"))) - 1
    weighted = sources.withColumn(
        "schedule", config.schedule_of(F.col("source.name"), rank)
    ).withColumns(
        {
            "weight": F.element_at("schedule.demand", -1),
            "limit": config.max_epochs * F.col("source_size"),
        }
    )
    weighted = weighted.withColumn(
        "limit", F.when(F.col("weight") > 0, F.col("limit")).otherwise(0)
    )
    order_by = [F.try_divide("limit", "weight"), "source"]
    global_window = Window.partitionBy()
    remaining_words = config.budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum("limit", [], order_by)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_cumsum(
        "weight", [], order_by
    )
    levels = weighted.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(
        F.col("limit").cast("double"),
        F.col("weight") * F.max("level").over(global_window),
    )
    return levels.select("source", "source_size", "schedule", target.alias("target"))


def _invert_schedule_cdf(fraction: Column, schedule: Column) -> Column:
    """Return the time at which the schedule's cumulative integral reaches `fraction` (0 to 1) of its total."""
    weights = schedule["weights"]
    cumulative = schedule["demand"]
    n_segments = F.size(weights) - 1
    target_area = fraction * F.element_at(cumulative, -1)

    def solve_in_segment(segment: Column) -> Column:
        weight = weights[segment]
        residual = target_area - cumulative[segment]
        slope = (weights[segment + 1] - weight) * n_segments
        # Solve weight * t + slope * t^2 / 2 = residual, using the form that is also valid for a zero slope.
        return segment / n_segments + 2 * residual / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * residual, F.lit(0)))
        )

    return let(
        F.size(F.filter(cumulative, lambda area: area < target_area)) - 1,
        solve_in_segment,
    )
