"""Ragged arrays: variable-length rows stored in one flat array, matching Arrow's list and string layout."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View an Arrow string or binary array as rows of `dtype` values. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.bounds)
        )

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values in each row. Values must be in the range `[0, 2 ** 32)`."""
        packed_keys = np.sort((self.owners << 32) | self.values.astype(np.int64))
        return RaggedArray(packed_keys & 0xFFFFFFFF, self.bounds).where(
            np.diff(packed_keys, prepend=-1) > 0
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, computed independently of the other rows."""
        sums = np.zeros(len(self))
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


def build_struct_lists(
    row_indices: np.ndarray, rows: int, **fields: np.ndarray
) -> pa.Array:
    """Build an Arrow array of `rows` struct lists, grouping `fields` by `row_indices`, which must be sorted."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_indices, np.arange(rows + 1)), pa.int32()), structs
    )
