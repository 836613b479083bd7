"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array."""

from typing import NamedTuple

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flat array, followed by the last row's end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    ends = counts.cumsum()
    shifts = (starts - ends + counts).repeat(counts)
    return shifts + np.arange(len(shifts))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row i is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        keys = np.sort(rows << 32 | columns)
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        return cls(
            np.searchsorted(keys >> 32, np.arange(num_rows + 1)),
            keys & 0xFFFFFFFF,
            np.diff(offsets),
        )

    @property
    def height(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        entry_indices = concat_ranges(self.bounds[rows], counts)
        return SparseRows(
            counts_to_offsets(counts),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries with a boolean mask, preserving the number of rows."""
        return SparseRows(
            counts_to_offsets(mask)[self.bounds], self.columns[mask], self.values[mask]
        )
