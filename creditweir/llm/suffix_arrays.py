"""Word-level suffix array over a shard of texts, with vectorized search for batches of queries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from creditweir.llm.arrays import Ragged, concat_ranges, group_sorted_keys


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` words match, with their suffix array ranges."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array over texts encoded as non-negative word ids.

    Each text in ``texts`` ends with a unique separator, so matches cannot cross text boundaries.
    """

    def __init__(self, words: Ragged):
        self._separators = len(words)
        symbols = np.insert(
            words.values + len(words), words.ends, np.arange(len(words))
        )
        self.texts = Ragged.from_lengths(symbols, words.lengths + 1)
        self.order = sort_suffixes(symbols)

    def search(self, queries: Ragged) -> Iterator[SuffixMatches]:
        """Search for every suffix of every query, narrowing its range one word at a time.

        Yields matches of length 1, then length 2, and so on. Negative ids never match.
        """
        starts = np.arange(len(queries.values))
        ends = np.repeat(queries.ends, queries.lengths)
        symbols = np.where(queries.values < 0, -1, queries.values + self._separators)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = symbols[starts + length]
            low = self._first_not_below(targets, length, low, high)
            high = self._first_not_below(targets + 1, length, low, high)
            length += 1
            found = low < high
            yield SuffixMatches(length, starts[found], low[found], high[found])
            can_extend = found & (starts + length < ends[starts])
            starts = starts[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def occurrences(self, low: np.ndarray, high: np.ndarray) -> Ragged:
        """Return the positions in ``texts`` of the suffixes in each range."""
        return Ragged.from_lengths(
            self.order[concat_ranges(low, high - low)], high - low
        )

    def _first_not_below(self, targets, depth: int, low, high) -> np.ndarray:
        """Binary search for the next word's lower bound in ranges sharing ``depth`` words."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_below = self.texts.values[self.order[mid] + depth] < targets[pending]
            low[pending[is_below]] = mid[is_below] + 1
            high[pending[~is_below]] = mid[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        groups = group_sorted_keys(keys[key_order])
        rank[suffixes] = np.repeat(tied[groups.starts], groups.lengths)
        tied = tied[np.repeat(groups.lengths > 1, groups.lengths)]
        prefix_length *= 2
    return order
