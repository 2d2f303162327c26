"""A suffix array over one shard of symbols, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from forecourt.llm.arrays import mark_run_starts, mark_duplicates

# Sentinel values; real symbols are positive. Matches never span a GAP, and END_MARK terminates a pattern.
GAP, END_MARK = 0, -1


class SuffixArray:
    """A suffix array built by prefix doubling. `symbols` must end with `GAP`."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = np.flatnonzero(symbols)
        # Gaps get unique ranks below all symbols, so ties never extend past a gap.
        ranks = np.arange(len(symbols))
        tied = np.arange(len(self.order))
        keys = symbols[self.order].astype(np.int64)
        depth = 1
        while len(tied):
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied][sort_order]
            is_run_start = mark_run_starts(keys[sort_order])
            ranks[suffixes] = len(symbols) + np.maximum.accumulate(tied * is_run_start)
            still_tied = mark_duplicates(is_run_start)
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = ranks[suffixes] * (2 * len(symbols)) + ranks[suffixes + depth]
            depth *= 2

    def narrow(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for every suffix of `patterns`, extending the matches one symbol at a time.

        Yields `(length, starts, low, high)`: the match length, the positions in `patterns` that still
        match, and for each the range of `order` that holds its occurrences. The last length yielded
        for a position is its longest match.
        """
        starts = np.flatnonzero(patterns != END_MARK)
        low, high = np.zeros_like(starts), np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = patterns[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            starts, low, high = (values[low < high] for values in (starts, low, high))
            length += 1
            yield length, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
