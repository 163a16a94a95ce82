"""A compressed FM-index over the passages of one shard, with batched search.

Symbols are integers starting at 1. Searches are vectorised: each array operation advances all of
them by one step, so the per-symbol work runs in NumPy.
"""

import numpy as np

from doorstep.llm.words import sizes_to_offsets


class WaveletTree:
    """Answers rank queries on a sequence, using roughly as many bits as its entropy.

    Each node splits a symbol range into halves of similar total frequency, so frequent symbols are
    near the root. A node's id is the first symbol of its upper half, and 0 denotes a leaf. The
    sequence must contain every symbol from 0 to its maximum, and at least two distinct symbols.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = offsets = sizes_to_offsets(np.bincount(sequence))
        alphabet_size = len(offsets) - 1
        self._bit_start = np.zeros(alphabet_size, np.int64)
        self._child = np.zeros(2 * alphabet_size, np.int32)
        low = np.array([0])
        high = np.array([alphabet_size])
        child_slot = np.array([0])
        levels, num_bits = [], 0
        while len(low):
            middle = np.searchsorted(offsets, (offsets[low] + offsets[high]) // 2)
            node = np.clip(middle, low + 1, high - 1)
            sizes = offsets[high] - offsets[low]
            self._child[child_slot], self._bit_start[node] = (
                node,
                num_bits + sizes_to_offsets(sizes)[:-1],
            )
            levels.append(is_upper := sequence >= np.repeat(node, sizes))
            num_bits += len(is_upper)

            sequence = np.concatenate(
                [sequence.compress(~is_upper), sequence.compress(is_upper)]
            )
            low = np.append(low, node)
            high = np.append(node, high)
            is_internal = high - low > 1
            sequence = sequence[np.repeat(is_internal, offsets[high] - offsets[low])]
            low = low[is_internal]
            high = high[is_internal]
            child_slot = np.append(2 * node, 2 * node + 1)[is_internal]

        bits = np.concatenate([*levels, np.zeros(64 - num_bits % 64, bool)])
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self._ones_before_node = self._ones_before(self._bit_start)
        self.bit_count = num_bits

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in column `i` of `ends`."""
        ranks = np.empty_like(ends)
        query_ids, node = np.arange(len(symbols)), np.full(len(symbols), self._child[0])
        while len(query_ids):
            is_upper = symbols >= node
            ones = self._ones_before(self._bit_start.take(node) + ends)
            ones -= self._ones_before_node.take(node)
            ends, node = np.where(is_upper, ones, ends - ones), self._child.take(
                2 * node + is_upper
            )
            if len(active := np.flatnonzero(node)) < len(query_ids):
                finished = np.flatnonzero(node == 0)
                ranks[:, query_ids[finished]] = ends[:, finished]
                query_ids, symbols, node, ends = (
                    values.take(active, axis=-1)
                    for values in (query_ids, symbols, node, ends)
                )
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        ones_in_word = np.bitwise_count(self._words.take(word_index) & low_mask)
        return self._ones_before_word.take(word_index) + ones_in_word


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages, stored as a wavelet tree.

    `symbols` holds the concatenated passages, and `sizes` their lengths. Matches never cross a
    passage boundary. The suffix array is discarded; only its longest common prefix (LCP) array is
    retained.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        text = np.insert(symbols.astype(np.int32), sizes_to_offsets(sizes)[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])

        # A range-minimum segment tree in heap layout. Leaf r is the LCP of rows r - 1 and r.
        self._leaves = 1 << len(text).bit_length()
        levels = [np.zeros(self._leaves, np.min_scalar_type(lcp.max()))]
        levels[0][1 : len(text)] = lcp
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._least_shared = np.concatenate([levels[-1], *reversed(levels)])

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query passages.

        A match for passage `p` must occur at least `min_counts[p]` times in the index. Each passage
        is processed by backward search. When a match cannot be extended by the next symbol, it is
        truncated from the right until it has more occurrences, and the extension is retried
        (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(symbols), np.int32)
        offsets = sizes_to_offsets(sizes)
        start, pos, match_len = (
            offsets[:-1],
            offsets[1:] - 1,
            np.zeros(len(sizes), np.int32),
        )
        intervals = np.tile([[0], [self._rows]], len(sizes))
        while len(active := np.flatnonzero(pos >= start)):
            start, pos, match_len, min_counts, intervals = (
                values.take(active, axis=-1)
                for values in (start, pos, match_len, min_counts, intervals)
            )
            symbol = symbols[pos]
            extended = self._transform.smaller[symbol] + self._transform.rank(
                symbol, intervals
            )
            found = extended[1] - extended[0] >= min_counts
            intervals, match_len = (
                np.where(found, extended, intervals),
                match_len + found,
            )
            statistics[pos] = match_len
            needs_retry = ~found & (match_len > 0)
            intervals[:, needs_retry], match_len[needs_retry] = self._shorten(
                intervals[:, needs_retry]
            )
            pos -= ~needs_retry
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        lengths = self._least_shared[self._leaves + intervals].max(axis=0)
        parents = np.tile([[0], [self._rows]], len(lengths))
        nonempty = lengths > 0
        for side in (0, 1):
            parents[side, nonempty] = self._nearest_below(
                intervals[side, nonempty], lengths[nonempty], side
            )
        return parents, lengths

    def _nearest_below(
        self, rows: np.ndarray, limits: np.ndarray, side: int
    ) -> np.ndarray:
        """Search left (0) or right (1) from each row for the nearest LCP value below its limit."""
        node, step = self._leaves + rows, 2 * side - 1
        active = np.arange(len(rows))
        while len(active := active[self._least_shared[node[active]] >= limits[active]]):
            neighbour = node[active] + step
            node[active] = np.where(neighbour & 1 == side, neighbour, neighbour >> 1)
        active = np.arange(len(rows))
        while len(active := active[node[active] < self._leaves]):
            near_child = 2 * node[active] + 1 - side
            node[active] = near_child + step * (
                self._least_shared[near_child] >= limits[active]
            )
        return node - self._leaves


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with its LCP array.

    Each 0 separator is treated as a unique symbol, so the longest passage bounds the number of
    doubling rounds.
    """
    sep_counts = np.cumsum(text == 0, dtype=np.int32)
    ranks = [np.where(text == 0, sep_counts, text + sep_counts[-1])]
    suffix_array = np.arange(len(text))
    while True:
        rank_pairs = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffix_array = suffix_array[np.argsort(rank_pairs[suffix_array], kind="stable")]
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty_like(ranks[0]))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
