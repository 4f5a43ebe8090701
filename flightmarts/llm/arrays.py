"""Ragged arrays backed by flat NumPy arrays, and 64-bit hashing utilities."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the row before."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for every element of that run."""
    return ufunc.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> Self:
        """Read the bytes of a string or binary column as ``dtype``; nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_runs(cls, values: np.ndarray, is_run_start: np.ndarray) -> Self:
        """Split the values into rows, starting a new row wherever ``is_run_start`` is true."""
        return cls(values, np.append(np.flatnonzero(is_run_start), len(values)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` once per element of the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the given values and the same offsets."""
        return type(self)(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Sum each row, preserving the dtype; empty rows sum to 0."""
        totals = np.zeros(len(self), self.values.dtype)
        is_non_empty = self.lengths > 0
        totals[is_non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_non_empty]
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return type(self)(
            self.values[ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def distinct(self) -> Self:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        mask = mark_run_starts(values)
        mask[self.offsets[:-1][self.lengths > 0]] = True
        return self.with_values(values).where(mask)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array; uint64 becomes int64, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)
