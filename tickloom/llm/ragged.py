"""Represent string and list columns as flat NumPy arrays for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def is_utf8_start_byte(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return utf8_bytes & 0xC0 != 0x80


def count_pairs(
    rows: np.ndarray, columns: np.ndarray, column_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count distinct (row, column) pairs, returning a sparse COO matrix sorted by row and then column."""
    key_dtype = (
        np.uint32
        if int(rows.max(initial=0)).bit_length() + column_bits <= 32
        else np.uint64
    )
    packed_keys, counts = np.unique(
        rows.astype(key_dtype) << column_bits | columns.astype(key_dtype),
        return_counts=True,
    )
    packed_keys = packed_keys.astype(np.int64)
    return packed_keys >> column_bits, packed_keys & ((1 << column_bits) - 1), counts


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; null rows are empty."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        """Split flat values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> Self:
        """Build from Python sequences, one per row."""
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow list column."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), np.asarray(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Build from a string or binary column, reinterpreting its bytes as ``dtype``."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> Self:
        """Build from the Unicode code points of a string column."""
        utf32_bytes = cls.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, "<u4"),
            np.asarray(pc.utf8_length(texts).fill_null(0)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[:-1][row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def merged(self, group_offsets: np.ndarray) -> Self:
        """Merge consecutive rows. ``group_offsets`` holds each group's first row index, then the total row count."""
        return type(self)(self.values, self.offsets[group_offsets])

    def followed_by(self, other: Self) -> Self:
        """Return this array's rows followed by the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return type(self)(np.concatenate([self.values, other.values]), offsets)

    def each_ending_with(self, value: int) -> Self:
        """Return a copy with ``value`` appended to every row."""
        return self.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_lists(self, dtype: DTypeLike) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.astype(dtype, copy=False)
        )

    def to_bytes(self, dtype: DTypeLike = np.uint8) -> pa.Array:
        """Convert to an Arrow binary column, serializing each row's values as ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
