"""NumPy idioms that the corpus operators share inside their tasks."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard

_COLUMN_HEADER = struct.Struct("<qqB?")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences, from the hashes of their prefixes and of their last elements."""
    return splitmix64(prefixes * np.uint64(0x9E3779B97F4A7C15) + following)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the number of the piece that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + length)` over all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of rows that are equal in all columns."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    bounds = np.flatnonzero(edge)
    return bounds[:-1], bounds[1:]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most `limit`. An element that is larger stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def overlapping_chunks(
    lengths: np.ndarray, step: int, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`(sequence, start, length)` of pieces such that any `overlap + 1` adjacent elements lie in exactly one."""
    counts = np.maximum(1, -((overlap - lengths) // step))
    sequence = lengths_to_segment_ids(counts)
    starts = concat_ranges(0, counts) * step
    return sequence, starts, np.minimum(step + overlap, lengths[sequence] - starts)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable `argsort` of non-negative integers.

    Sorting values is many times faster than sorting indices, so each index rides in the low bits of its key. Keys
    too wide for that are sorted by their high bits first, which leaves next to nothing for a second pass.
    """
    index_bits = len(keys).bit_length()
    excess = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    tagged = (keys.astype(np.uint64, copy=False) >> excess) << index_bits
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = (tagged & ((1 << index_bits) - 1)).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if excess else order


class UniqueValues(NamedTuple):
    """An array's different values in ascending order, where each first occurs, and each element's value number."""

    values: np.ndarray
    first: np.ndarray
    inverse: np.ndarray


def distinct(keys: np.ndarray) -> UniqueValues:
    """`np.unique` with indices and inverse, for non-negative integers."""
    order = stable_argsort(keys)
    ordered = keys[order]
    starts, ends = run_bounds(ordered)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = lengths_to_segment_ids(ends - starts)
    return UniqueValues(ordered[starts], order[starts], inverse)


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer arrays: ascending ones as differences, others from their minimum, byte plane by byte plane."""
    parts = []
    for column in columns:
        values = column.astype(np.int64, copy=False)
        ascending = bool((values[1:] >= values[:-1]).all())
        base = int(values.min()) if len(values) else 0
        small = (np.diff(values, prepend=base) if ascending else values - base).view(
            "<u8"
        )
        width = (int(small.max(initial=0)).bit_length() + 7) // 8
        parts.append(_COLUMN_HEADER.pack(len(values), base, width, ascending))
        parts.append(
            np.ascontiguousarray(
                small.view(np.uint8).reshape(-1, 8)[:, :width].T
            ).tobytes()
        )
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays given to `pack`, as signed 64-bit integers."""
    raw = zstandard.decompress(packed)
    at = 0
    columns = []
    while at < len(raw):
        count, base, width, ascending = _COLUMN_HEADER.unpack_from(raw, at)
        at += _COLUMN_HEADER.size
        planes = np.zeros((count, 8), np.uint8)
        for plane in range(width):
            planes[:, plane] = np.frombuffer(raw, np.uint8, count, at)
            at += count
        small = planes.view("<i8").ravel()
        columns.append((np.cumsum(small) if ascending else small) + base)
    return columns


def component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes, the lowest node that it can reach over the edges from `left` to `right`."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
