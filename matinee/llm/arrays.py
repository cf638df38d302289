"""Vectorized operations on Arrow batches using flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target size of the column slice a task processes at a time. Bounds memory use and improves CPU cache locality.
SLICE_BYTES = 2**20


class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """View a binary column without nulls as rows of ``dtype`` values."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def appended(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. Always true for the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct uint64 key, in ascending key order, and each key's zero-based dense rank."""
    # A value sort is several times faster than argsort, so replace each key's low bits with its index.
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = np.argsort(keys)
        sorted_keys = keys[order]
    is_new_key = changes(sorted_keys)
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_new_key) - 1
    return order[is_new_key], codes


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of a binary ``column``. Longer values are never split."""
    for batch in batches:
        if batch.num_rows:
            slice_starts = np.flatnonzero(
                changes(Ragged.from_binary(batch[column]).offsets[:-1] // size)
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*slice_starts.tolist(), batch.num_rows])
            )
