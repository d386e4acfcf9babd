"""A suffix array over one shard of training text, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skyledger.llm.batches import is_run_start, concat_ranges, iter_slices

_OCCURRENCES_PER_BATCH = 1 << 20


class SuffixArray:
    """The lexicographically sorted suffixes of a sequence of non-negative symbols.

    The last symbol must be a sentinel that occurs in no pattern, so that comparisons stay in bounds.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """For each `patterns[start : start + length]`, return the range of `order` with that prefix.

        Each range is narrowed by binary search, one symbol at a time.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._first_from(targets, depth, low[active], high[active])
            high[active] = self._first_from(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def maximal_matches(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find maximal matches of at least `min_lengths` symbols that begin at `starts` in `patterns`.

        Yields the positions in `patterns`, positions in the indexed sequence and lengths of matches that
        cannot be extended in either direction. `patterns` must end with a sentinel absent from the sequence.
        """
        low, high = self.find(patterns, starts, min_lengths)
        for batch in iter_slices(high - low, _OCCURRENCES_PER_BATCH):
            counts = high[batch] - low[batch]
            pattern_pos = np.repeat(starts[batch], counts)
            text_pos = self.order[concat_ranges(low[batch], counts)]
            left_maximal = patterns[pattern_pos - 1] != self.symbols[text_pos - 1]
            pattern_pos = pattern_pos[left_maximal]
            text_pos = text_pos[left_maximal]
            lengths = np.repeat(min_lengths[batch], counts)[left_maximal]
            active = np.arange(len(pattern_pos))
            while len(active):
                offsets = lengths[active]
                active = active[
                    patterns[pattern_pos[active] + offsets]
                    == self.symbols[text_pos[active] + offsets]
                ]
                lengths[active] += 1
            yield pattern_pos, text_pos, lengths

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose symbol at `depth` is >= its target."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson-Sadakane)."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, depth = symbols.astype(np.int64), 1
    while len(tied):
        key_order = keys.argsort()
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = 1 + np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order
