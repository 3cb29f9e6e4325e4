"""Ragged arrays: variable-length sequences stored in a single flat NumPy array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_idx = np.repeat(np.arange(len(counts)), counts)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(counts)[row_idx]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def index_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each row within its run."""
    index = np.arange(len(is_start))
    return index - np.maximum.accumulate(index * is_start)


class Ragged(NamedTuple):
    """A ragged array where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The sequences cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Create a view of the bytes in an Arrow string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Create a ragged array from numeric Arrow lists, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Ragged:
        """Create a ragged array by copying slices of ``values``. The slices may overlap."""
        offsets = lengths_to_offsets(lengths)
        index = np.repeat(starts - offsets[:-1], lengths)
        index += np.arange(len(index))
        return cls(values[index], offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def mapped(self, lookup: np.ndarray) -> Ragged:
        """Map each value to its entry in ``lookup``."""
        return Ragged(lookup[self.values], self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the sequences at the given indices."""
        return Ragged.of_slices(
            self.values, self.offsets[indices], self.lengths[indices]
        )

    def expanded(self, lookup: Ragged) -> Ragged:
        """Flat-map each value to the sequence at that index in ``lookup``."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence."""
        sums = np.zeros(len(self.offsets) - 1, self.values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums

    def ended_with(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each sequence."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per sequence."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw in-memory bytes of each sequence."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, offsets, data]
        )
