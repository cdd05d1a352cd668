"""Vectorized utilities for ragged arrays, hashing and Arrow conversion."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored as a flat array plus offsets.

    List `i` is `values[bounds[i]:bounds[i + 1]]`, and `bounds` starts at 0.
    """

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-list sum of integer `terms`, which must be aligned with `values`."""
        return np.diff(prefix_sums(terms)[self.bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], prefix_sums(mask)[self.bounds])

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Ragged(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        return sorted_lists.where(sorted_lists.changes())

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a list or differ from the previous value."""
        changed = np.ones(len(self.values), bool)
        changed[1:] = self.values[1:] != self.values[:-1]
        changed[self.bounds[:-1][self.sizes > 0]] = True
        return changed


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return `range(start, start + size)` for each start and size, as a ragged array."""
    bounds = prefix_sums(sizes)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `weights` into consecutive slices that each sum to less than `limit`, excluding their first element."""
    batch_ids = np.cumsum(weights, dtype=np.int64) // limit
    return starmap(
        slice,
        pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(weights)]
        ),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_odd_numbers(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    counters = np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return (mix64(counters * GOLDEN_RATIO_64) | np.uint64(1)).reshape(shape)


def binary_parts(array: pa.Array) -> Ragged:
    """Return a zero-copy ragged view of the bytes in an Arrow binary array."""
    _, offsets, data = array.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    bounds = np.frombuffer(offsets, offset_type)[
        array.offset : array.offset + len(array) + 1
    ].astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def list_parts(array: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a numeric Arrow list array to a ragged array. The input must not contain nulls."""
    return Ragged(
        pc.list_flatten(array).to_numpy(),
        prefix_sums(pc.list_value_length(array).to_numpy()),
    )


def binary_array(lists: Ragged) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each list as one value."""
    offsets = (lists.bounds * lists.values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(lists.values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each row as one value."""
    return binary_array(
        Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
