"""Vectorized text utilities: texts as one byte array and words as 64-bit hashes, with no Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    combine_hashes,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def make_normalization_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored contiguously: sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Build a ragged byte array from an Arrow string or binary column, which must not contain nulls."""
        flat = texts.cast(pa.large_binary())
        flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
        _, offset_buffer, data = flat.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(flat) + 1, 8 * flat.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Copy the given slices of `values` into a new ragged array."""
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array of each sequence's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(
    texts: pa.Array | pa.ChunkedArray,
    normalization_table: bytes = make_normalization_table(WHITESPACE),
) -> RaggedArray:
    """Translate each text with `normalization_table`, split it on spaces, and hash each word."""
    raw = RaggedArray.of_bytes(texts)
    space = ord(" ")
    text_starts = raw.offsets + np.arange(len(raw.offsets))
    data = np.insert(
        np.frombuffer(raw.values.tobytes().translate(normalization_table), np.uint8),
        raw.offsets,
        space,
    )
    in_word = data != space
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    return RaggedArray(
        _hash_slices(data, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, text_starts),
    )


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    packed_bytes = uint64_windows(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return combine_hashes(
            splitmix64(packed_bytes[positions] << unused_bits),
            remaining.view(np.uint64),
        )

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_slices] - 1) // 8
    slice_idx = long_slices[lengths_to_segment_ids(num_extra_blocks)]
    offsets = 8 * concat_ranges(1, num_extra_blocks)
    np.add.at(
        hashes,
        slice_idx,
        hash_blocks(starts[slice_idx] + offsets, lengths[slice_idx] - offsets),
    )
    return hashes
