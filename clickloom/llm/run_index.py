"""A run-length Burrows-Wheeler index for computing matching statistics over a few megabytes of text.

It follows the r-index of Gagie, Navarro and Prezza (2018): the transform (BWT) is run-length encoded, and the suffix
array is sampled only at run boundaries. Patterns are streamed through it as in PHONI (Boucher et al., 2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm.arrays import (
    lengths_to_offsets,
    overlapping_chunks,
    run_bounds,
    stable_argsort,
)
from clickloom.llm.bits import BitVector
from clickloom.llm.texts import RaggedArray

# Symbol 0 is end padding, 1 terminates each text, and byte values start at 2.
_SEPARATOR = 1
_FIRST_BYTE = np.uint16(2)
_SYMBOL_BITS = 9
_SEGMENT_BYTES = 256


class RunIndex:
    """A run-length BWT index of one or more texts. Matches never cross text boundaries."""

    def __init__(self, texts: RaggedArray, horizon: int):
        """Build the index. Match lengths are exact up to `horizon`; longer ones may be underestimated."""
        symbols = np.insert(texts.values + _FIRST_BYTE, texts.offsets[1:], _SEPARATOR)
        suffixes = _suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        starts, ends = run_bounds(bwt)
        self._heads = bwt[starts]
        self._first_row = starts
        self._last_row = ends - 1
        self._first_sample = suffixes[starts]
        self._last_sample = suffixes[ends - 1]
        is_run_end = np.zeros(len(symbols), bool)
        is_run_end[ends - 1] = True
        self._run_ends = BitVector.of(is_run_end)

        self._by_symbol = stable_argsort(self._heads)
        self._symbol_keys = (
            self._heads[self._by_symbol].astype(np.int64) * self.runs + self._by_symbol
        )
        # The offset that the last-to-first (LF) mapping adds to the rows of each run.
        self._shift = np.empty(self.runs, np.int64)
        self._shift[self._by_symbol] = lengths_to_offsets(
            (ends - starts)[self._by_symbol]
        )[:-1]
        self._shift -= starts

        self._horizon = horizon
        self._ahead = sliding_window_view(np.pad(symbols, (0, horizon)), horizon + 1)
        self._separators = BitVector.of(symbols == _SEPARATOR)

    @property
    def runs(self) -> int:
        """The number of runs in the BWT. Repeated text adds very few."""
        return len(self._heads)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return self._separators.rank(positions.astype(np.int64))

    def matching_statistics(
        self, patterns: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and indexed position of the longest match starting at each byte of the patterns.

        Patterns are split into overlapping segments and scanned backwards in lockstep. If the next byte equals the
        current run's symbol, the match is extended by one LF-mapping step; otherwise it moves to another run.
        """
        pattern_idx, starts, sizes = overlapping_chunks(
            patterns.lengths, _SEGMENT_BYTES, self._horizon - 1
        )
        longest_first = np.argsort(-sizes)
        cursor = (patterns.offsets[pattern_idx] + starts + sizes)[longest_first]
        sizes = sizes[longest_first]
        symbols = patterns.values + _FIRST_BYTE
        lengths = np.zeros(len(symbols), np.int32)
        positions = np.zeros(len(symbols), np.int32)
        row = np.zeros(len(sizes), np.int64)
        length = np.zeros(len(sizes), np.int32)
        position = np.full(len(sizes), self._first_sample[0], np.int32)
        for active in np.searchsorted(-sizes, -np.arange(sizes.max(initial=0))):
            cursor = cursor[:active] - 1
            row = row[:active]
            length = length[:active]
            position = position[:active]
            symbol = symbols[cursor]
            run = self._run_ends.rank(row)
            mismatches = np.flatnonzero(self._heads[run] != symbol)
            repositioned = self._extend_elsewhere(
                symbol[mismatches],
                run[mismatches],
                position[mismatches],
                length[mismatches],
            )
            row = row + self._shift[run]
            position = position - 1
            length = length + 1
            row[mismatches], position[mismatches], length[mismatches] = repositioned
            lengths[cursor], positions[cursor] = length, position
        return lengths, positions

    def _extend_elsewhere(
        self,
        symbol: np.ndarray,
        run: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(row, position, length)` after extending the match from the previous or next run of `symbol`.

        Picks the run whose nearest suffix array sample has the longer common prefix with the current match.
        """
        if not len(symbol):
            return run, position, length
        insert_idx = np.searchsorted(
            self._symbol_keys, symbol.astype(np.int64) * self.runs + run
        )
        prev_run = self._by_symbol[insert_idx - 1]
        next_run = self._by_symbol.take(insert_idx, mode="wrap")
        matched = self._ahead[position]

        def common_prefix_length(
            candidate: np.ndarray, sample: np.ndarray
        ) -> np.ndarray:
            equal = self._ahead[sample] == matched
            equal[:, -1] = False
            return np.where(
                self._heads[candidate] == symbol,
                np.minimum(equal.argmin(axis=1), length),
                -1,
            )

        prev_lcp = common_prefix_length(prev_run, self._last_sample[prev_run])
        next_lcp = common_prefix_length(next_run, self._first_sample[next_run])
        use_prev, length = prev_lcp >= next_lcp, np.maximum(prev_lcp, next_lcp) + 1
        row = np.where(
            use_prev,
            self._last_row[prev_run] + self._shift[prev_run],
            self._first_row[next_run] + self._shift[next_run],
        )
        position = (
            np.where(
                use_prev, self._last_sample[prev_run], self._first_sample[next_run]
            )
            - 1
        )
        return (
            np.where(length > 0, row, 0),
            np.where(length > 0, position, self._first_sample[0]),
            length,
        )


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied in each round."""
    size, prefix_length = len(symbols), 4
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = stable_argsort(keys)
        tied = suffixes[tied_rows] = suffixes[tied_rows][order]
        starts, ends = run_bounds(keys[order])
        ranks = rank[tied] = np.repeat(tied_rows[starts] + 1, ends - starts)
        still_tied = np.flatnonzero(np.repeat(ends - starts > 1, ends - starts))
        tied_rows = tied_rows[still_tied]
        keys = ranks[still_tied] * (size + 1) + rank.take(
            tied[still_tied] + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffixes
