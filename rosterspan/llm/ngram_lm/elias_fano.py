"""Elias-Fano encoding of sorted integers in about ``2 + log2(range / count)`` bits each, with vectorised in-place reads.

The low bits of each value are bit-packed. The high bits are unary-coded: each value appends a one, and each increment
of the high part appends a zero (Vigna, "Quasi-succinct indices", 2013).
"""

import numpy as np

from rosterspan.llm.batches import prefix_sums

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative 64-bit integers sorted in ascending order."""
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    # Pad both ends with a zero so that each run of values sharing a high part is delimited by two zeros.
    one_positions = (values >> width) + np.arange(1, count + 1)
    unary = np.zeros((one_positions[-1] + 65) // 64 * 64, bool)
    unary[one_positions] = True
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, count=width, bitorder="little"
    )
    header = np.array([count, width, len(unary) // 64], np.int64)
    return b"".join(
        [
            header,
            np.packbits(unary, bitorder="little"),
            np.packbits(low_bits, bitorder="little"),
            bytes(8),
        ]
    )


class EliasFano:
    """A zero-copy view of the output of ``encode``. Only a rank index, sampled every 64 unary bits, is precomputed."""

    def __init__(self, encoded: memoryview | bytes):
        self.count, self._width, n_words = np.frombuffer(encoded, np.int64, 3).tolist()
        self._unary = np.frombuffer(encoded, np.uint64, n_words, offset=24)
        low_start = 24 + 8 * n_words
        self._low_windows = np.ndarray(
            len(encoded) - low_start - 7, np.int64, encoded, low_start, strides=1
        )
        self._ones_before = prefix_sums(np.bitwise_count(self._unary))
        self._zeros_before = 64 * np.arange(n_words + 1) - self._ones_before

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes - 1
        ) << self._width | self._low(indexes)

    def index_of(self, values: np.ndarray) -> np.ndarray:
        """Return each value's first index, or -1 if absent, by binary search among entries with the same high part."""
        high = values >> self._width
        low = values & ((1 << self._width) - 1)
        in_range = high < self._zeros_before[-1] - 1
        high = high * in_range
        start = self._select(high, ones=False) - high
        end = self._select(high + 1, ones=False) - high - 1

        search_indexes = np.flatnonzero(end - start > 1)
        first = start[search_indexes]
        length = (end - start)[search_indexes]
        target_low = low[search_indexes]
        for _ in range(int(length.max(initial=1) - 1).bit_length()):
            half = length >> 1
            first += half * (self._low(first + half - 1) < target_low)
            length -= half
        start[search_indexes] = first
        return np.where(in_range & (start < end) & (self._low(start) == low), start, -1)

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return self._low_windows[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the one bits (or zero bits, if ``ones`` is false) with the given zero-based ``ranks``."""
        rank_index = self._ones_before if ones else self._zeros_before
        word_indexes = np.searchsorted(rank_index, ranks, side="right") - 1
        bits = self._unary[word_indexes] if ones else ~self._unary[word_indexes]
        remaining = (ranks - rank_index[word_indexes]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper = remaining >= lower_popcount
            shift = in_upper * np.uint8(np.iinfo(half_dtype).bits)
            remaining -= in_upper * lower_popcount
            offset += shift
            bits = (bits >> shift).astype(half_dtype)
        return 64 * word_indexes + (offset + _SET_BITS[bits, remaining])
