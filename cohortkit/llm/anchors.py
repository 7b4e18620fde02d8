"""Minimizer sampling of the suffixes that must be sorted to find every repeated fixed-length window.

A window's anchor (minimizer) is the position, within its first `span` bytes, of the substring with the smallest hash.
It depends only on the window's content, so identical windows have the same anchor substring at the same offset.
Consecutive windows usually share an anchor and are grouped into a segment.
"""

import numpy as np

from cohortkit.llm.arrays import flag_run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows hashed per chunk, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def split_by_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, span: int
) -> dict[str, np.ndarray]:
    """Split the texts delimited by `offsets` into segments that cover all windows. `span` must be a power of two.

    Returns, per segment: its `text` index, the hash of its anchor substring (`bucket`), the byte offset of its
    first window (`start`), the distance from there to the anchor (`lead`), its `length`, and `periodic_end`.

    In a periodic region, such as a long run of dashes, every period would produce a duplicate segment.
    Only the first is returned, with `periodic_end` set to the end of the region. Otherwise `periodic_end` is 0.
    """
    change_points, anchors, hashes = _find_anchors(data, window, span)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([change_points, offsets, start_limits]))
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    fits_in_text = bounds[:-1] < start_limits[text_idx]
    text_idx = text_idx[fits_in_text]
    start = bounds[:-1][fits_in_text]
    n_windows = np.diff(bounds)[fits_in_text]
    anchor_idx = np.searchsorted(change_points, start, "right") - 1
    bucket = hashes[anchor_idx]
    anchor_offset = anchors[anchor_idx] - start
    end = start + n_windows + window - 1

    run_bounds = np.append(
        np.flatnonzero(flag_run_starts(text_idx, bucket, anchor_offset, n_windows)),
        len(start),
    )
    periodic_end = np.zeros(len(start), np.int64)
    keep_mask = np.ones(len(start), bool)
    for run_idx in np.flatnonzero(np.diff(run_bounds) > 2):
        first = run_bounds[run_idx]
        stop = run_bounds[run_idx + 1]
        region = data[start[first] : end[stop - 1]]
        period = n_windows[first]
        match_end = (
            start[first]
            + period
            + np.append(region[period:] != region[:-period], True).argmax()
        )
        last = first + np.searchsorted(end[first:stop], match_end, "right") - 1
        if last > first:
            periodic_end[first], keep_mask[first + 1 : last + 1] = (
                end[last] - offsets[text_idx[first]],
                False,
            )

    columns = {
        "text": text_idx,
        "bucket": bucket,
        "start": start - offsets[text_idx],
        "lead": anchor_offset,
        "length": end - start,
    }
    return {
        name: values[keep_mask]
        for name, values in (columns | {"periodic_end": periodic_end}).items()
    }


def _find_anchors(
    data: np.ndarray, window: int, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors and their hashes. Ignores text boundaries."""
    substring_length = window - span + 1
    powers, inverse_powers = (
        np.cumprod(np.full(_CHUNK_SIZE + window, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    positions = np.arange(_CHUNK_SIZE + span, dtype=np.uint64)
    prefix_sums = np.zeros(_CHUNK_SIZE + window, np.uint64)
    chunk_results = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1]
        n = len(chunk)
        np.cumsum(chunk * inverse_powers[:n], out=prefix_sums[1 : n + 1])
        hashes = (
            prefix_sums[substring_length : n + 1]
            - prefix_sums[: n + 1 - substring_length]
        ) * powers[substring_length : n + 1]
        # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
        minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        for bit in range(span.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(1 << bit)], minimizers[1 << bit :])
        change_points = np.flatnonzero(flag_run_starts(minimizers))
        anchors = (minimizers[change_points] & _POSITION_MASK).astype(np.int64)
        chunk_results.append(
            np.stack(
                [
                    chunk_start + change_points,
                    chunk_start + anchors,
                    hashes[anchors].view(np.int64),
                ]
            )
        )
    change_points, anchors, hashes = np.hstack(chunk_results)
    is_new_anchor = flag_run_starts(anchors)
    return change_points[is_new_anchor], anchors[is_new_anchor], hashes[is_new_anchor]
