"""Best-two-fit bin packing on a histogram of sizes.

The method is from Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
Items of the same size are interchangeable, so each bin pattern is computed once and repeated while
enough items remain. Runtime therefore depends on capacity and is nearly independent of item count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np


def plan_bins(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield the item sizes in each bin pattern and the number of bins that use it.

    `counts[n]` is the number of items of size n, and the last index is the bin capacity.
    Items of size 0 are ignored.
    """
    remaining_counts = counts.astype(np.int64)
    capacity = len(counts) - 1
    remaining_counts[0] = 0
    while remaining_counts.any():
        sizes = _fill_bin(remaining_counts.copy(), capacity)
        num_bins = min(
            remaining_counts[size] // count for size, count in Counter(sizes).items()
        )
        np.subtract.at(remaining_counts, sizes, num_bins)
        yield sizes, int(num_bins)


def _fill_bin(counts: np.ndarray, free_space: int) -> list[int]:
    """Fill a bin greedily, largest item first, then replace the last item with a pair if that fits better."""
    sizes = []
    while len(candidate_sizes := np.flatnonzero(counts[: free_space + 1])):
        size = int(candidate_sizes[-1])
        num_items = min(int(counts[size]), free_space // size)
        sizes += [size] * num_items
        counts[size] -= num_items
        free_space -= size * num_items
    if (
        free_space
        and len(sizes) > 1
        and sum(pair := _find_best_pair(counts, free_space + sizes[-1])) > sizes[-1]
    ):
        sizes[-1:] = pair
    return sizes


def _find_best_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two item sizes that best fill `free_space`, or an empty list if no pair fits.

    Ties go to the most evenly sized pair, which saves small items for later bins.
    """
    sizes = np.flatnonzero(counts[:free_space])
    smaller = sizes[2 * sizes <= free_space][::-1]
    larger = sizes[np.searchsorted(sizes, free_space - smaller, side="right") - 1]
    totals = np.where((larger > smaller) | (counts[smaller] > 1), larger + smaller, 0)
    return (
        [int(larger[totals.argmax()]), int(smaller[totals.argmax()])]
        if totals.any()
        else []
    )
