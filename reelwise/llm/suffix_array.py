"""A word-level suffix array over one shard of documents, with batched pattern search."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow.compute as pc

from reelwise.llm.arrays import parent_indices, run_start_mask
from reelwise.llm.words import Words


class SuffixArray:
    """A suffix array where `order` holds suffix positions in sorted order and text `i` starts at `offsets[i]`.

    Each text ends with a unique sentinel, so matches never cross text boundaries.
    """

    def __init__(self, words: Words):
        text_indices = np.arange(len(words.offsets) - 1)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.text_at = parent_indices(self.offsets)
        self._vocabulary = words.vocabulary
        self._symbols = np.insert(
            words.ids, words.offsets[1:], len(words.vocabulary) + text_indices
        )
        self.order = _sorted_suffixes(self._symbols)

    def search(
        self, patterns: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of every pattern, extending the match one word at a time.

        For each match length starting at 1, yield the length, the positions in `patterns.ids` where
        a match of that length starts, and for each position the slice `low:high` of `order` that
        lists its occurrences in the shard.
        """
        pattern_symbols = (
            pc.index_in(patterns.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[patterns.ids]
        )
        ends = patterns.offsets[1:][parent_indices(patterns.offsets)]
        suffixes = np.arange(len(pattern_symbols))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        for depth in count():
            in_bounds = suffixes + depth < ends[suffixes]
            suffixes = suffixes[in_bounds]
            low = low[in_bounds]
            high = high[in_bounds]
            symbol = pattern_symbols[suffixes + depth]
            low = self._first_not_below(symbol, depth, low, high)
            high = self._first_not_below(symbol + 1, depth, low, high)
            suffixes, low, high = (
                suffixes[low < high],
                low[low < high],
                high[low < high],
            )
            if not len(suffixes):
                return
            yield depth + 1, suffixes, low, high

    def _first_not_below(
        self, symbol: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._symbols[self.order[middle] + depth] < symbol[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied. The last symbol must be unique."""
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    offset = 1
    while len(tied):
        is_run_start = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = order[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + offset]
        sort_idx = np.argsort(keys)
        order[tied], keys, offset = suffixes[sort_idx], keys[sort_idx], 2 * offset
    return order
