"""Variable-length rows stored as flat NumPy arrays, with zero-copy Arrow conversion."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values, like ``np.unique`` but several times faster on hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and indices into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def iter_row_spans(
    bounds: np.ndarray, max_values: int, max_rows: int = 4096
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` row spans limited by ``max_values`` and ``max_rows``.

    Rows are never split, so a row longer than ``max_values`` gets its own span.
    """
    start = 0
    while start < len(bounds) - 1:
        max_stop = int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield start, stop
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """View the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, dtype), lengths_to_bounds([]))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> Ragged:
        """Build a ragged array from one or more row arrays."""
        return cls(np.concatenate(rows), lengths_to_bounds([len(row) for row in rows]))

    @classmethod
    def stack(cls, parts: Sequence[Ragged]) -> Ragged:
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_bounds(lengths)
        )

    def to_arrow(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def chunks(self, max_values: int, max_rows: int = 4096) -> Iterator[Ragged]:
        """Yield all rows in order, in chunks small enough for the CPU cache."""
        for start, stop in iter_row_spans(self.bounds, max_values, max_rows):
            bounds = self.bounds[start : stop + 1]
            yield Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric ``key`` so that no group is split across batches.

    Many small groups can then share one call, avoiding the per-group overhead of ``applyInArrow``.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start)
    if pending:
        yield pending
