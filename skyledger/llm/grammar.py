"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

A rule expands to a pair of symbols, and a symbol is a token id or a rule. Each pass counts adjacent
pairs and replaces many frequent ones at once, whereas the original algorithm replaces one at a time.
Passes repeat until no pair occurs at least `MIN_PAIR_COUNT` times.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import sizes_to_offsets, is_run_start, concat_ranges

# Storing a rule and its length costs four symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 5
# Each pass lowers the pair frequency threshold by this factor.
_COUNT_STEP = 16


class Grammar(NamedTuple):
    """Symbols below `first_rule` are token ids; symbol `first_rule + i` expands to `rules[i]`.

    `lengths[i]` is the number of ids that rule `i` expands to. A rule references only earlier symbols.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self) -> np.ndarray:
        """Decode all token ids, expanding each distinct symbol only once."""
        sizes = self._symbol_lengths()
        offsets = sizes_to_offsets(sizes)
        expansions = self._expand(np.arange(len(sizes)), offsets[:-1], 0, offsets[-1])
        return expansions.take(
            concat_ranges(offsets.take(self.sequence), sizes.take(self.sequence))
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, clipped to bounds. Only overlapping rules are expanded."""
        offsets = sizes_to_offsets(self._symbol_lengths().take(self.sequence))
        start, stop = np.clip([start, max(start, stop)], 0, offsets[-1])
        in_range = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        return self._expand(
            self.sequence[in_range].astype(np.int64), offsets[in_range], start, stop
        )

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Expand `symbols`, which begin at `offsets`, into the token ids in `[start, stop)`."""
        sizes = self._symbol_lengths()
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            in_range = (offsets < stop) & (offsets + sizes[symbols] > start)
            is_id = in_range & (symbols < self.first_rule)
            is_rule = in_range & (symbols >= self.first_rule)
            ids[offsets[is_id] - start] = symbols[is_id]
            left, right = (
                self.rules[symbols[is_rule] - self.first_rule].astype(np.int64).T
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets[is_rule], offsets[is_rule] + sizes[left]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress token ids into a grammar, replacing the most frequent pairs first."""
    sequence = ids.astype(np.uint32)
    first_rule = symbol_count = int(sequence.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.uint32)]
    lengths = np.ones(first_rule, np.uint32)
    min_count = len(sequence)
    # Positions whose pair may be frequent. Merging an infrequent pair's symbols with their other
    # neighbours cannot make it frequent, so it is never recounted.
    is_candidate = np.ones_like(sequence[1:], bool)
    while np.count_nonzero(is_candidate) >= MIN_PAIR_COUNT:
        positions, starts, counts = _find_frequent_pairs(
            sequence, np.flatnonzero(is_candidate), symbol_count
        )
        if not len(counts):
            break
        min_count = max(MIN_PAIR_COUNT, min(min_count, counts[0]) // _COUNT_STEP)
        positions = positions.take(concat_ranges(starts, counts))
        is_candidate[:] = False
        is_candidate[positions] = True
        counts = counts[counts >= min_count]
        ranks = np.full(len(sequence) + 1, len(counts), np.int32)
        ranks[1:][positions[: counts.sum()]] = np.arange(
            len(counts), dtype=np.int32
        ).repeat(counts)
        selected, pair_ranks = _resolve_overlaps(ranks, len(counts))
        if not len(selected):
            break

        position_by_rank = np.full(len(counts), -1)
        position_by_rank[pair_ranks] = selected
        symbol_by_rank = (symbol_count - 1 + np.cumsum(position_by_rank >= 0)).astype(
            np.uint32
        )
        rules.append(sequence[position_by_rank[position_by_rank >= 0, None] + [0, 1]])
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )
        symbol_count = len(lengths)

        sequence[selected] = symbol_by_rank.take(pair_ranks)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][selected] = False
        sequence = sequence[keep_mask]
        is_candidate = is_candidate[keep_mask[1:]]
    return Grammar(first_rule, np.concatenate(rules), lengths[first_rule:], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, symbol_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `positions` grouped by pair, and each frequent group's start and size, largest first."""
    pairs = sequence.take(positions).astype(np.int64)
    pairs *= symbol_count
    pairs += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if symbol_count**2 << position_bits < 1 << 63:
        # Packing the position into the low bits and sorting is much faster than an argsort.
        pairs <<= position_bits
        pairs |= positions
        pairs.sort()
        positions = pairs & ((1 << position_bits) - 1)
        pairs >>= position_bits
    else:
        order = pairs.argsort()
        positions, pairs = positions[order], pairs[order]
    lag = MIN_PAIR_COUNT - 1
    is_frequent = pairs[lag:] == pairs[:-lag]
    is_boundary = np.append(is_run_start(pairs), True)
    starts = np.flatnonzero(is_frequent & is_boundary[: -lag - 1])
    counts = (
        np.flatnonzero(is_frequent & is_boundary[lag + 1 :]) + MIN_PAIR_COUNT - starts
    )
    order = np.argsort(-counts, kind="stable")
    return positions, starts[order], counts[order]


def _resolve_overlaps(
    padded_ranks: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping pairs to replace.

    `padded_ranks` holds the rank at each position, with `sentinel` at both ends and for unranked pairs.
    A pair takes priority over less frequent pairs that overlap it. In the remainder, such as runs of one
    symbol, every other position is selected. A pair left with a single occurrence gets no rule.
    """
    ranks = padded_ranks[1:-1]
    is_selected = np.zeros(len(padded_ranks), bool)
    is_selected[1:-1] = (ranks < padded_ranks[:-2]) & (ranks < padded_ranks[2:])
    remaining = np.flatnonzero(
        (ranks < sentinel) & ~(is_selected[:-2] | is_selected[1:-1] | is_selected[2:])
    )
    run_start = np.maximum.accumulate(
        remaining * is_run_start(remaining - np.arange(len(remaining)))
    )
    is_selected[1:][remaining[(remaining - run_start) & 1 == 0]] = True
    selected = np.flatnonzero(is_selected[1:-1])
    pair_ranks = ranks.take(selected).astype(np.intp)
    is_repeated = (np.bincount(pair_ranks) > 1).take(pair_ranks)
    return selected[is_repeated], pair_ranks[is_repeated]
