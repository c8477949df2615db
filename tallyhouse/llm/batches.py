"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, then the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_size(
    texts: pa.Array, size: int = 1 << 19, times: np.ndarray | int = 1
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``size`` bytes to bound memory use.

    ``times`` weights each text's size by the number of times it will be repeated.
    """
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() * times)[
        :-1
    ]
    return (slice(*bounds) for bounds in pairwise(run_offsets(starts // size).tolist()))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of a partition sorted by integer ``keys``. Callers must bound group size.

    For millions of tiny groups this is several times cheaper than ``applyInArrow``.
    """
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1].tolist()
        yield from (rows[start:end] for start, end in pairwise(starts))
        pending_group = rows[starts[-1] :]
    if pending_group is not None:
        yield pending_group


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        parts = [text or b"" for text in texts.to_pylist()]
        # Pad the buffer so an 8-byte read from anywhere in the last word stays in bounds.
        data = b" ".join([b"", *parts, b" " * 8])
        self.data = data.lower() if lower_ascii else data
        octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (octets == 0x20) | ((octets >= 0x09) & (octets <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(
            self.starts, counts_to_offsets([len(part) + 1 for part in parts])
        )
        self.counts = np.diff(self.offsets)

    def excerpts(
        self, span_starts: np.ndarray, counts: np.ndarray | int
    ) -> list[bytes]:
        """Return spans of ``counts`` words at word indices ``span_starts``, preserving spacing."""
        starts = self.starts[span_starts].tolist()
        ends = self.ends[span_starts + counts - 1].tolist()
        return [self.data[start:end] for start, end in zip(starts, ends)]

    def hashes(self, span_starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each span, based only on its words and their order."""
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(num_words, _GOLDEN_GAMMA_INVERSE))
        return mix64(
            (prefix_sums[span_starts + counts] - prefix_sums[span_starts])
            * inverse_powers[span_starts]
        )

    def _word_hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes
