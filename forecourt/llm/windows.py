"""Vectorized anchor (minimizer) selection and radix sorting for fixed-length byte windows of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import mark_run_starts, mark_duplicates, find_segment_ids

DIGIT_BYTES = 8
# Anchors are computed for this many windows at a time, so the working set fits in the CPU cache.
BLOCK_WINDOWS = 1 << 16

# Odd hash constants with well-mixed bits.
_MULTIPLIER = 0x9E3779B97F4A7C15
_FINISHER = 0xD6E8FEB86659FD93


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    # Whether the anchor repeats within the run, in which case it may contain duplicate windows.
    recurs: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Runs]:
    """Assign every `length`-byte window of every text to exactly one run.

    A window's anchor is its minimizer: the lowest hash among its substrings of a fixed, shorter
    length. Equal windows therefore share an anchor, and adjacent windows usually do.
    """
    width = 1 << ((length // 3).bit_length() - 1)
    hashes_per_window = length - width + 1
    start_limits = offsets[1:] - length + 1
    boundaries = np.sort(np.concatenate([offsets, start_limits]))
    for base in range(0, len(data) - length + 1, BLOCK_WINDOWS):
        hashes = _rolling_hashes(data[base : base + BLOCK_WINDOWS + length - 1], width)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        is_run_start = mark_run_starts(anchors)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        recurs = np.zeros(len(starts), bool)
        recurs[
            find_segment_ids(
                starts,
                np.flatnonzero(
                    (hashes[hashes_per_window - 1 :] == anchors) & ~is_run_start
                ),
            )
        ] = True

        rows = find_segment_ids(offsets, base + starts)
        runs = (
            anchors[starts],
            rows,
            base + starts - offsets[rows],
            np.diff(starts, append=len(anchors)),
            recurs,
        )
        in_bounds = base + starts < start_limits[rows]
        yield Runs(*(column[in_bounds] for column in runs))


def find_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, is_bucket_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows by MSD radix sorting suffixes of `data` on their first `length` bytes.

    `is_bucket_start` marks the first suffix of each bucket formed so far. Each pass splits the
    buckets on the next digit and drops singletons. Returns the remaining suffixes and their
    bucket-start mask. Each bucket holds equal windows, in input order.
    """
    digit_view = np.ndarray(
        len(data) - DIGIT_BYTES + 1, f">u{DIGIT_BYTES}", data, strides=1
    )
    for depth in range(0, length, DIGIT_BYTES):
        # The last digit overlaps the previous one to avoid reading past the window.
        digits = digit_view[min(depth, length - DIGIT_BYTES) :][suffixes].astype(
            np.uint64
        )
        splits = np.flatnonzero(mark_run_starts(digits) & ~is_bucket_start)
        if len(splits):
            buckets = np.cumsum(is_bucket_start)
            needs_sort = np.zeros(buckets[-1] + 1, bool)
            needs_sort[buckets[splits]] = True
            to_sort = np.flatnonzero(needs_sort[buckets])
            sorted_indices = to_sort[np.lexsort((digits[to_sort], buckets[to_sort]))]
            suffixes = suffixes.copy()
            suffixes[to_sort], digits[to_sort] = (
                suffixes[sorted_indices],
                digits[sorted_indices],
            )
            is_bucket_start = is_bucket_start | mark_run_starts(digits)
        if not (is_duplicate := mark_duplicates(is_bucket_start)).all():
            suffixes = suffixes[is_duplicate]
            is_bucket_start = is_bucket_start[is_duplicate]
    return suffixes, is_bucket_start


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes starting at each position. `width` must be a power of two."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    span = 1
    while span < width:
        hashes = (
            hashes[:-span] * np.uint64(pow(_MULTIPLIER, span, 1 << 64)) + hashes[span:]
        )
        span *= 2
    return (hashes * np.uint64(_FINISHER)).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
