"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as bit planes, searchable without decoding."""

from collections.abc import Sequence
from typing import Self

import numpy as np

from clickloom.llm.bits import BitVector


class WaveletMatrix:
    """Stores one plane per code bit, most significant first. Each plane stably partitions the next, zeros before ones.

    Codes index the `alphabet` by descending frequency, which keeps the high-order planes sparse and easy to compress.
    """

    def __init__(self, alphabet: np.ndarray, planes: Sequence[BitVector]):
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, symbols: np.ndarray) -> Self:
        """Build a wavelet matrix from a sequence of non-negative integers."""
        counts = np.bincount(symbols)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbol_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        symbol_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = symbol_to_code[symbols], []
        for bit in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            is_set = codes & (1 << bit) != 0
            planes.append(BitVector.of(is_set))
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = _descend(plane, bits, positions)
        return self.alphabet[codes]

    def count(self, symbol: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of the symbol in the range `[start, end)`."""
        return len(self._bottom_rows(symbol, start, len(self) if end is None else end))

    def locate(self, symbol: int) -> np.ndarray:
        """Return the positions of the symbol in ascending order."""
        bottom_range = self._bottom_rows(symbol, 0, len(self))
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for plane in reversed(self.planes) if bottom_range else ():
            bit = bool(positions[0] >= plane.zeros)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def expanded(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for bit, plane in enumerate(reversed(self.planes)):
            is_set = plane.unpacked()
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~is_set)] = codes[: plane.zeros]
            restored_codes[np.flatnonzero(is_set)] = codes[plane.zeros :] | (1 << bit)
            codes = restored_codes
        return self.alphabet[codes]

    def _bottom_rows(self, symbol: int, start: int, end: int) -> range:
        """Map the symbol's occurrences in `[start, end)` to their contiguous index range after the last plane."""
        codes = np.flatnonzero(self.alphabet == symbol)
        if not len(codes):
            return range(0)
        bounds = np.array([start, end])
        for bit, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = _descend(plane, codes >> bit & 1, bounds)
        return range(*bounds)


def _descend(plane: BitVector, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ones_before = plane.rank(positions)
    return np.where(bits, plane.zeros + ones_before, positions - ones_before)
