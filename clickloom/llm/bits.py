"""A bit vector with vectorized rank and select queries."""

from typing import Self

import numpy as np

from clickloom.llm.arrays import lengths_to_offsets


class BitVector:
    """Bits packed into little-endian 64-bit words, with a cumulative count of set bits before each word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))
        self.zeros = size - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Build a bit vector from booleans, padded so that `rank` accepts the position just past the last bit."""
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (self.words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.words[word_idx] if bit else ~self.words[word_idx]
        local_ranks = ranks - prefix_counts[word_idx]
        positions = 64 * word_idx
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_counts = np.bitwise_count(words & ((1 << half_width) - 1))
            in_upper = local_ranks >= lower_counts
            words = np.where(in_upper, words >> half_width, words)
            local_ranks = local_ranks - in_upper * lower_counts
            positions += in_upper * half_width
        return positions
