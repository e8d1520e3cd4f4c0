"""FM-index built by each task over its shard of passages (Ferragina and Manzini, 2000).

All queries are vectorized, so the passages streamed against the index are processed together.
"""

import numpy as np

from plantcast.llm.arrays import sizes_to_offsets, expand_group_indices

_END_SYMBOL = 0


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.min_scalar_type(-len(bits) - 256)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree over the dense alphabet 0, 1, 2..., using at most entropy + 2 bits per symbol.

    Each node splits its symbol range to balance the total frequency of the two sides, so frequent symbols have short
    paths. A node's ID is the first symbol of its right subtree, and 0 denotes any leaf.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(sequence))
        alphabet_size = len(self.smaller) - 1
        self._offset = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros((alphabet_size, 2), np.int32)

        low = np.array([0])
        high = np.array([alphabet_size])
        nodes = self._split(low, high)
        self._root = nodes[0]
        levels = [np.zeros(0, np.bool_)]
        total_bits = 0
        while (is_internal := nodes > 0).any():
            sizes = self.smaller[high] - self.smaller[low]
            sequence = sequence[np.repeat(is_internal, sizes)]
            low = low[is_internal]
            high = high[is_internal]
            nodes = nodes[is_internal]
            sizes = sizes[is_internal]
            self._offset[nodes] = total_bits + sizes_to_offsets(sizes)[:-1]
            levels.append(is_right := sequence >= np.repeat(nodes, sizes))
            total_bits += len(is_right)
            sequence = np.concatenate([sequence[~is_right], sequence[is_right]])
            low = np.concatenate([low, nodes])
            high = np.concatenate([nodes, high])
            children = self._split(low, high)
            self._children[nodes] = children.reshape(2, -1).T
            nodes = children
        self._bits = BitVector(np.concatenate(levels))
        self._ones_before = self._bits.rank(self._offset)
        self.stored_bits = total_bits

    def _split(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        midpoint = (self.smaller[low] + self.smaller[high]) // 2
        upper = np.searchsorted(self.smaller, midpoint, "right")
        nearest = upper - (
            self.smaller[upper] - midpoint > midpoint - self.smaller[upper - 1]
        )
        return np.where(high - low > 1, np.clip(nearest, low + 1, high - 1), 0)

    def rank(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the positions in the corresponding column of `pos`."""
        ranks = pos.copy()
        cols = np.arange(len(symbols))
        nodes = np.full(len(symbols), self._root)
        while self._root and len(cols):
            is_right = symbols >= nodes
            ones = self._bits.rank(self._offset[nodes] + pos) - self._ones_before[nodes]
            pos = np.where(is_right, ones, pos - ones)
            nodes = self._children.ravel()[2 * nodes + is_right].astype(np.int64)
            if len(done := np.flatnonzero(nodes == 0)):
                ranks[:, cols[done]] = pos.take(done, axis=1)
                active = np.flatnonzero(nodes)
                cols = cols[active]
                nodes = nodes[active]
                symbols = symbols[active]
                pos = pos.take(active, axis=1)
        return ranks


class LCPTree:
    """A range-minimum segment tree over the longest common prefix (LCP) array."""

    def __init__(self, lcp: np.ndarray):
        self._leaves = 1 << len(lcp).bit_length()
        levels = [
            np.pad(lcp, (0, self._leaves - len(lcp))).astype(
                np.min_scalar_type(lcp.max())
            )
        ]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        self._least = np.concatenate([levels[-1], *reversed(levels)])

    def enclosing(
        self, intervals: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shorten each match until its suffix array interval widens, and return the parent intervals and lengths."""
        lengths = self._least[self._leaves + intervals].max(axis=0)
        parents = np.repeat([[0], [num_rows]], len(lengths), axis=1)
        nonempty = np.flatnonzero(lengths)
        for side, step in enumerate((-1, 1)):
            parents[side, nonempty] = self._nearest_below(
                intervals[side, nonempty], lengths[nonempty], step
            )
        return parents, lengths

    def _nearest_below(
        self, rows: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        nodes = rows + self._leaves
        ascending = np.arange(len(rows))
        while len(
            ascending := ascending[self._least[nodes[ascending]] >= limits[ascending]]
        ):
            neighbor = nodes[ascending] + step
            nodes[ascending] = neighbor >> ((neighbor & 1) == (step < 0))
        descending = np.arange(len(rows))
        while len(descending := descending[nodes[descending] < self._leaves]):
            near_child = 2 * nodes[descending] + (step < 0)
            nodes[descending] = np.where(
                self._least[near_child] < limits[descending],
                near_child,
                near_child + step,
            )
        return nodes - self._leaves


class FMIndex:
    """An FM-index of passages over the dense alphabet 1, 2, 3... Matches never cross passage boundaries.

    A passage flagged in `is_duplicated` is stored once but counted twice.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, is_duplicated: np.ndarray
    ):
        text = np.insert(symbols, bounds[1:], _END_SYMBOL)
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._prefixes = LCPTree(lcp)
        self._doubled = BitVector(
            np.repeat(is_duplicated, np.diff(bounds) + 1)[suffixes]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_count: int
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that occurs at least `min_count` times.

        Each passage is scanned right to left, extending the match by one backward search step at a time. If that
        leaves too few occurrences, the match is first shortened from the right (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, pos = bounds[:-1], bounds[1:] - 1
        lengths = np.zeros(len(pos), np.int32)
        ranges = np.repeat([[0], [self._rows]], len(pos), axis=1)
        while len(active := np.flatnonzero(pos >= starts)):
            starts = starts[active]
            pos = pos[active]
            lengths = lengths[active]
            ranges = ranges.take(active, axis=1)
            symbol = symbols[pos]
            next_ranges = self._preceding.smaller[symbol] + self._preceding.rank(
                symbol, ranges
            )
            weighted_ranges = next_ranges + self._doubled.rank(next_ranges)
            can_extend = weighted_ranges[1] - weighted_ranges[0] >= min_count
            must_shrink = ~can_extend & (lengths > 0)
            lengths = lengths + can_extend
            ranges = np.where(can_extend, next_ranges, ranges)
            statistics[pos] = lengths
            ranges[:, must_shrink], lengths[must_shrink] = self._prefixes.enclosing(
                ranges[:, must_shrink], self._rows
            )
            pos = pos - ~must_shrink
        return statistics


def find_maximal_matches(
    statistics: np.ndarray, bounds: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and end of each maximal match of at least `min_length` symbols."""
    passage, start = expand_group_indices(np.diff(bounds))
    is_maximal = (statistics >= min_length) & (
        (start == 0) | (np.roll(statistics, 1) <= statistics)
    )
    return passage[is_maximal], start[is_maximal], (start + statistics)[is_maximal]


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling, treating every end symbol as distinct."""
    end_counts = np.cumsum(text == _END_SYMBOL)
    keys = np.where(text == _END_SYMBOL, end_counts, text + end_counts[-1])
    ranks_by_level = []
    suffixes = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    tied = np.arange(len(text))
    while len(tied):
        order = np.argsort(keys, kind="stable")
        suffixes[tied] = suffixes[tied[order]]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[suffixes[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = (
            ranks[suffixes[tied]].astype(np.int64) << 32
            | ranks[suffixes[tied] + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(ranks.copy())

    lcp = np.zeros(len(text), np.int64)
    for level, level_ranks in reversed(list(enumerate(ranks_by_level[:-1]))):
        lcp[1:] += (
            level_ranks[suffixes[:-1] + lcp[1:]] == level_ranks[suffixes[1:] + lcp[1:]]
        ) * (1 << level)
    return suffixes, lcp
