"""Compressed index for one shard of passages; see :mod:`tallyhouse.llm.substrings`.

Implements a word-level FM-index (Ferragina and Manzini, 2000). Matching statistics follow
Ohlebusch, Gog and Kügel (2010), and the wavelet tree uses the level-wise layout of Claude, Navarro
and Ordóñez (2015). All operations are vectorised over arrays of positions.
"""

import numpy as np

from tallyhouse.llm.batches import counts_to_offsets, run_offsets


class _WaveletLevel:
    """One wavelet tree level: a packed bit vector with a cumulative popcount per 64-bit block."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.blocks))
        self.zeros = len(bits) - int(self.ones_before[-1])

    def descend(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next level, where zeros are ordered before ones."""
        block_indices = positions >> 6
        prefix_bits = self.blocks.take(block_indices, mode="wrap")
        prefix_bits <<= (64 - (positions & 63)).view(np.uint64)
        rank1 = self.ones_before.take(block_indices, mode="wrap")
        rank1 += np.bitwise_count(prefix_bits)
        rank0 = positions - rank1
        return rank0 + bits * (self.zeros + rank1 - rank0)


class WaveletTree:
    """Supports rank queries over a sequence, using space close to the sequence's entropy.

    A symbol with relative frequency ``p`` has depth ``ceil(-log2 p)``, so frequent words use
    fewer bits.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        depths = np.ceil(np.log2(len(symbols) / np.maximum(counts, 1))).clip(min=1)
        self.depths = np.where(counts > 0, depths, 0).astype(np.int8)
        self.codes = np.zeros(len(counts), np.int32)
        branches = np.zeros(1, np.int32)
        for depth in range(self.depths.max()):
            # Assign the last branches to leaves, so deeper symbols form a prefix of each level.
            branches = np.concatenate([branches, branches | (1 << depth)])
            leaves = np.flatnonzero(self.depths == depth + 1)
            branches, self.codes[leaves] = np.split(
                branches, [len(branches) - len(leaves)]
            )

        self.levels = []
        codes = self.codes[symbols]
        for depth in range(self.depths.max()):
            codes = codes[: counts[self.depths > depth].sum()]
            bits = (codes & (1 << depth)) != 0
            self.levels.append(_WaveletLevel(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        self.leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), int)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of ``symbols[i]`` before each of ``positions[:, i]``.

        Every queried symbol must occur in the sequence.
        """
        return self._descend(symbols, positions) - self.leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        negated_depths = -self.depths[symbols]
        order = np.argsort(negated_depths, kind="stable")
        codes = self.codes[symbols[order]].astype(int)
        positions = positions.take(order, axis=1)
        active_counts = np.searchsorted(
            negated_depths[order], -np.arange(len(self.levels))
        )
        for depth, (level, count) in enumerate(zip(self.levels, active_counts)):
            positions[:, :count] = level.descend(
                (codes[:count] >> depth) & 1, positions[:, :count]
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[:, order] = positions
        return leaf_positions


class FmIndex:
    """Finds the longest previously seen substring starting at each word of a passage.

    ``symbols`` are the word IDs of the indexed passages, numbered from 1 without gaps, and
    ``offsets`` delimit the passages. ``corpus_positions`` locate each word in the corpus: they
    increase by one within a passage, and lower means earlier. Neither the text nor the suffix
    array is stored.

    A match is a suffix array interval, which corresponds to a suffix tree node.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, corpus_positions: np.ndarray
    ):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, self.common = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.symbol_starts = counts_to_offsets(np.bincount(text))
        self.around = np.stack(
            [
                _find_nearest_smaller_lcp(self.common, -1),
                _find_nearest_smaller_lcp(self.common, 1),
            ]
        )

        corpus_positions = np.insert(
            corpus_positions, offsets[1:], np.iinfo(corpus_positions.dtype).max
        )[suffix_array]
        self.earliest = np.tile(corpus_positions, 2)
        node_ids, first_indices = np.unique(
            self._node(self.around[:, 1:-1]), return_index=True
        )
        bounds = self.around[:, 1:-1][:, first_indices[::-1]].T.ravel()
        self.earliest[node_ids[::-1]] = np.minimum.reduceat(self.earliest, bounds)[::2]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, corpus_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each word, counting only earlier corpus positions.

        All passages are scanned backwards in lockstep. If a match cannot be extended by the next
        word, it is truncated on the right until it can be extended or is empty.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        lengths = np.zeros(len(starts), np.int32)
        intervals = np.repeat([[0], [self.size]], len(starts), axis=1)
        while (active := cursors >= starts).any():
            starts = starts[active]
            cursors = cursors[active]
            lengths = lengths[active]
            intervals = intervals.compress(active, axis=1)

            extended, earliest = self._extend(symbols[cursors], intervals)
            found = (extended[0] < extended[1]) & (earliest < corpus_positions[cursors])
            boundaries = np.where(
                self.common[intervals[0]] >= self.common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            done = found | (lengths == 0)
            intervals = np.where(found, extended, self.around.take(boundaries, axis=1))
            lengths = np.where(
                found, lengths + 1, np.maximum(self.common[boundaries], 0)
            )
            statistics[cursors] = lengths
            cursors = cursors - done
        return statistics

    def _extend(
        self, symbols: np.ndarray, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step; return the new intervals and their first corpus positions.

        Consecutive identical queries, such as those from duplicate passages, share one wavelet
        tree traversal.
        """
        runs = run_offsets(symbols, *intervals)
        symbols = symbols[runs[:-1]]
        intervals = intervals.take(runs[:-1], axis=1)
        run_lengths = np.diff(runs)
        extended = self.symbol_starts[symbols] + self.preceding.rank(symbols, intervals)
        earliest = self.earliest.take(self._node(extended), mode="clip")
        return extended.repeat(run_lengths, axis=1), earliest.repeat(run_lengths)

    def _node(self, intervals: np.ndarray) -> np.ndarray:
        """Return a unique ID per node. No two internal nodes share their larger-LCP endpoint."""
        low, high = intervals
        endpoints = np.where(self.common[low] >= self.common[high], low, high - 1)
        return endpoints + self.size * (high - low > 1)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Zeros are passage terminators and never match. The LCP array is padded with -1 at both ends.
    """
    size = len(text)
    terminator_counts = np.cumsum(text == 0)
    sort_keys = np.where(text == 0, terminator_counts, text + terminator_counts[-1])
    ranks = []
    while True:
        suffix_array = np.argsort(sort_keys)
        rank = np.empty(size, np.int64)
        rank[suffix_array] = counts_to_offsets(np.diff(sort_keys[suffix_array]) != 0)
        if rank[suffix_array[-1]] == size - 1:
            break
        sort_keys = rank * size + np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank.astype(np.int32))

    lcp = np.zeros(size - 1, np.int32)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _find_nearest_smaller_lcp(lcp: np.ndarray, direction: int) -> np.ndarray:
    """For each LCP entry, return the index of the nearest smaller value in ``direction``."""
    last_index = len(lcp) - 1
    nearest = np.arange(len(lcp), dtype=np.int32) + direction
    nearest[lcp <= 0] = last_index if direction > 0 else 0
    pending = np.flatnonzero(lcp > 0)
    while len(pending := pending[lcp[nearest[pending]] >= lcp[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
