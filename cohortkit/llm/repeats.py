"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

1. Split texts into pieces around anchors (see `anchors`). Identical windows have identical anchors, so the anchor
   hash serves as the bucket key of the suffix array, and singleton buckets cannot contain duplicates.
2. Within each bucket, sort the suffixes starting at the anchors and the reversed prefixes before them (see
   `suffix_sort`). A window is a duplicate if and only if another piece matches far enough in both directions.
3. Split buckets larger than `block_size` into blocks and sort each separately. Each block forwards one occurrence
   of each window in narrower pieces, which are rebucketed by a longer substring until every bucket fits in one block.

Hashes are only used to group candidates. Every removal is verified by comparing the actual bytes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.anchors import split_by_anchors
from cohortkit.llm.arrays import flatten_to_bytes, flag_run_starts, slices_by_weight
from cohortkit.llm.buckets import drop_singleton_buckets, map_groups
from cohortkit.llm.expressions import let
from cohortkit.llm.rows import row_key
from cohortkit.llm.suffix_sort import sort_suffixes
from cohortkit.runtime.workspace import materialize, release_shuffle_files

# Maximum number of windows per piece in each successive pass over oversized buckets.
_SPANS = (256, 64, 16, 4, 1)
_TEXT_BYTES_PER_BATCH = 1 << 21
_PIECES_PER_BATCH = 1024


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    block_size: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Returns one row per document with its id, its UTF-8 length `n_bytes`, the merged removed
    `spans` as `start` and `end` byte offsets, the remaining bytes as `kept`, and their decoded form as `kept_text`.
    In `kept_text`, partially removed characters are replaced with U+FFFD.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows match each other and are
    all returned. Ids may be null or non-unique. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    data = F.coalesce(column(text_col), F.lit("")).cast("binary")
    texts = docs.select(row_key(id_col, text_col).alias("row"), data.alias("data"))
    duplicate_ranges = _find_duplicate_ranges(texts, min_bytes, block_size)
    release_shuffle_files(docs.sparkSession)
    ranges_by_text = duplicate_ranges.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    removal_result = _remove_byte_ranges(
        F.when(F.col("found").isNotNull(), F.col("data")), F.col("found")
    )
    kept_bytes = F.coalesce("cut.kept", "data")
    return (
        texts.join(ranges_by_text, "row", "left")
        .withColumn("cut", removal_result)
        .select(
            F.col("row.id").alias(id_col),
            F.length("data").cast("long").alias("n_bytes"),
            F.coalesce("cut.spans", F.array()).alias("spans"),
            kept_bytes.alias("kept"),
            F.make_valid_utf8(kept_bytes.cast("string")).alias("kept_text"),
        )
    )


def _find_duplicate_ranges(texts: DataFrame, window: int, block_size: int) -> DataFrame:
    """Return possibly overlapping (`row`, `start`, `end`) byte ranges that cover exactly the duplicate windows."""
    # Anchor substrings cover at least a third of the window, which keeps chance matches rare.
    span = next((span for span in _SPANS if 3 * span <= 2 * window), 1)
    metadata = materialize(_build_piece_metadata(texts, window, span))
    ranges = metadata.filter("periodic_end > 0").select(
        "row", "start", F.col("periodic_end").alias("end")
    )
    pieces = _join_piece_bytes(
        drop_singleton_buckets(metadata.drop("periodic_end"), block_size), texts
    )
    while True:
        next_span = next((candidate for candidate in _SPANS if candidate < span), 1)
        find_duplicates = functools.partial(
            _find_duplicates_in_blocks, window=window, span=span, narrower=next_span
        )
        blocks = pieces.withColumn(
            "block", F.pmod(F.xxhash64("row", "start"), F.col("n_blocks"))
        )
        schema = f"row {_get_row_key_type(texts)}, start long, end long, bucket long, lead long, data binary"
        results = materialize(
            map_groups(
                blocks, ["bucket", "block"], find_duplicates, schema, _PIECES_PER_BATCH
            )
        )
        ranges = ranges.union(
            results.filter("bucket IS NULL").select("row", "start", "end")
        )
        next_pieces = results.filter("bucket IS NOT NULL").drop("end")
        if next_pieces.count() == 0:
            return ranges
        pieces, span = drop_singleton_buckets(next_pieces, block_size), next_span


def _get_row_key_type(texts: DataFrame) -> str:
    return texts.schema["row"].dataType.simpleString()


def _build_piece_metadata(texts: DataFrame, window: int, span: int) -> DataFrame:
    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_weight(
                np.diff(flatten_to_bytes(batch["data"])[1]), _TEXT_BYTES_PER_BATCH
            ):
                pieces = split_by_anchors(
                    *flatten_to_bytes(batch["data"][chunk]), window, span
                )
                yield pa.record_batch(
                    {"row": batch["row"][chunk].take(pieces.pop("text")), **pieces}
                )

    schema = f"row {_get_row_key_type(texts)}, bucket long, start long, lead long, length long, periodic_end long"
    return texts.mapInArrow(extract_metadata, schema)


def _join_piece_bytes(metadata: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each piece's bytes to its metadata. Pieces are grouped by row key so each text is joined only once."""
    piece = F.struct("bucket", "n_blocks", "start", "lead", "length")
    pieces_by_text = metadata.groupBy("row").agg(F.collect_set(piece).alias("pieces"))

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "pieces",
            lambda p: p.withField("data", data.substr(p["start"] + 1, p["length"])),
        )

    return (
        texts.join(pieces_by_text, "row")
        .select("row", F.inline(let(F.col("data"), attach_bytes)))
        .drop("length")
    )


def _find_duplicates_in_blocks(
    pieces: pa.RecordBatch, window: int, span: int, narrower: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's duplicate byte range, then the narrower pieces from oversized buckets for the next pass."""
    bucket, block, start, lead = (
        pieces[name].to_numpy() for name in ("bucket", "block", "start", "lead")
    )
    data, offsets = flatten_to_bytes(pieces["data"])
    groups = np.cumsum(flag_run_starts(bucket, block))
    is_duplicate, is_first = _compare_windows(data, offsets, lead, groups, window, span)

    # All windows in a piece overlap at its anchor, so its duplicate windows form one contiguous range.
    matched = np.flatnonzero(is_duplicate.any(axis=0))
    min_lead = is_duplicate[:, matched].argmax(axis=0)
    max_lead = span - 1 - is_duplicate[::-1, matched].argmax(axis=0)
    anchor = start[matched] + lead[matched]
    yield _build_result_batch(
        pieces["row"].take(matched),
        start=anchor - max_lead,
        end=anchor - min_lead + window,
    )

    oversized = np.flatnonzero(pieces["n_blocks"].to_numpy() > 1)
    split_idx, oversized_idx = np.nonzero(
        is_first[:, oversized].reshape(span // narrower, narrower, -1).any(axis=1)
    )
    piece_idx = oversized[oversized_idx]
    new_anchor = lead[piece_idx] - split_idx * narrower
    new_lead = np.minimum(new_anchor, narrower - 1)
    key_starts = offsets[piece_idx] + new_anchor
    key_len = window - narrower + 1
    ends = np.minimum(key_starts + window, offsets[piece_idx + 1])
    yield _build_result_batch(
        pieces["row"].take(piece_idx),
        start=start[piece_idx] + new_anchor - new_lead,
        bucket=np.array(
            [xxhash.xxh3_64_intdigest(data[a : a + key_len]) for a in key_starts],
            np.uint64,
        ).view(np.int64),
        lead=new_lead,
        data=pa.array(
            [data[a:b].tobytes() for a, b in zip(key_starts - new_lead, ends)],
            pa.binary(),
        ),
    )


def _build_result_batch(row_keys: pa.Array, **columns) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        ["start", "end", "bucket", "lead"], pa.nulls(len(row_keys), pa.int64())
    )
    return pa.record_batch(
        {"row": row_keys}
        | null_columns
        | {"data": pa.nulls(len(row_keys), pa.binary())}
        | columns
    )


def _compare_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    lead: np.ndarray,
    groups: np.ndarray,
    window: int,
    span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for windows that have a duplicate in their group and for first occurrences in the group.

    Both masks have one row per distance from the window start to the anchor, and one column per piece.
    """
    n_pieces, anchors = len(lead), offsets[:-1] + lead
    suffix_len = offsets[1:] - anchors
    shifts = np.arange(span)[:, None]
    fwd_order, fwd_lcp = sort_suffixes(data, anchors, suffix_len, groups)
    bwd_order, bwd_lcp = sort_suffixes(data[::-1], len(data) - anchors, lead, groups)

    # Suffixes whose longest common prefix (LCP) reaches a given length form an interval of the suffix array.
    # Identical windows share both their forward and backward intervals.
    fwd_interval = np.cumsum(fwd_lcp < window - shifts, axis=1, dtype=np.int32).take(
        np.argsort(fwd_order), axis=1
    )
    bwd_interval = np.cumsum(bwd_lcp < shifts, axis=1, dtype=np.int32).take(
        np.argsort(bwd_order), axis=1
    )
    bits = n_pieces.bit_length()
    sorted_keys = np.sort(
        (fwd_interval.astype(np.int64) << bits | bwd_interval) << bits
        | np.arange(n_pieces),
        axis=1,
    )
    distance, rank = np.nonzero((sorted_keys[:, 1:] ^ sorted_keys[:, :-1]) >> bits == 0)
    earlier, later = (
        sorted_keys[distance, rank + step] & (1 << bits) - 1 for step in (0, 1)
    )

    is_duplicate = np.zeros((span, n_pieces), bool)
    is_first = (shifts <= lead) & (window - shifts <= suffix_len)
    is_duplicate[distance, earlier] = is_duplicate[distance, later] = True
    is_first[distance, later] = False
    return is_duplicate, is_first


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return a struct with the merged ranges as `spans` and the remaining bytes as `kept`. Null if `ranges` is null."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_ranges(texts: pa.Array, ranges_by_text: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in np.flatnonzero(ranges_by_text.is_valid()):
            starts, ends = (
                np.sort(field.to_numpy())
                for field in ranges_by_text[row].values.flatten()
            )
            is_gap = starts[1:] > ends[:-1]
            starts, ends = (
                starts[np.append(True, is_gap)].tolist(),
                ends[np.append(is_gap, True)].tolist(),
            )
            text = texts[row].as_py()
            results[row] = list(zip(starts, ends)), b"".join(
                text[a:b] for a, b in zip([0, *ends], [*starts, None])
            )
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    return remove_ranges(data, ranges)
