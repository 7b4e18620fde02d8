"""Helpers for text operators, built entirely from native Spark expressions."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In higher-order functions Spark would recompute it at each use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` < 1, where `sequence` would descend."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the inclusive prefix scan of an integer array under an associative `combine`.

    Appending to an array copies it, so a two-level blocked scan is used to keep long arrays cheap.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(_last(acc), x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
        )
        return F.array_prepend(F.flatten(scanned), 0)

    def split_into_blocks(values: Column) -> Column:
        block_indices = indices(F.ceil(F.size(values) / _SCAN_BLOCK_SIZE))
        return F.transform(
            block_indices,
            lambda i: F.slice(values, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def _last(values: Column) -> Column:
    return F.element_at(values, -1)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches, each with its `value` and `end` offset in code points.

    The pattern must never produce an empty match.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(
            F.size(matches) > 0,
            F.slice(prefix_scan(lengths, lambda a, b: a + b), 2, F.size(matches)),
        )
        ends = F.coalesce(ends, F.array())
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping (`start`, `end`) spans with one marker. Spans must be sorted by `start`."""

    def replace(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            part = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                encoded.substr(4 * start + 1, 4 * (end - start)),
            )
            return F.decode(part, "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), F.lit(marker)),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""),
            slice_text(_last(max_ends), F.length(text)),
        )

    def replace_if_nonempty(sorted_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
        encoded = F.encode(text, "UTF-32")
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        replaced = let(
            encoded,
            lambda utf32: let(
                max_ends, lambda ends: replace(utf32, sorted_spans, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(spans, replace_if_nonempty)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")
