"""Vectorised work on many sequences at once, for use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length in one array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        """Cut the values into consecutive rows of the given lengths."""
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        """Rows of 32-bit integers."""
        return cls.from_lengths(
            np.fromiter(chain(*rows), np.int32), list(map(len, rows))
        )

    @classmethod
    def from_binary(cls, column: pa.Array) -> "Ragged":
        """The bytes of each string or binary value; a null has none."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """The rows of all parts, one part after the other."""
        shifts = np.cumsum([0, *(len(part.values) for part in parts)])
        offsets = [part.starts + shift for part, shift in zip(parts, shifts)]
        values = np.concatenate([part.values for part in parts])
        return cls(values, np.concatenate([*offsets, shifts[-1:]]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def starts(self) -> np.ndarray:
        """Where each row begins."""
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        """Where each row ends, exclusively."""
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows that the given positions lie in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Add up one number per value within each row; an empty row gives 0."""
        totals = np.zeros(len(self), np.result_type(per_value, np.int64))
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            per_value, self.starts[filled], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        starts = self.offsets[rows]
        lengths = self.ends[rows] - starts
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def substitute(self, table: "Ragged") -> "Ragged":
        """Replace every value by the whole row of ``table`` that it numbers."""
        parts = table.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def to_binary(self) -> pa.Array:
        """Each row's bytes as one binary value."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of the ranges ``start .. start + length``, one range after the other."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def group_sorted_keys(*sorted_keys: np.ndarray) -> Ragged:
    """The first key, cut into rows wherever any of the keys changes."""
    begins = np.ones(len(sorted_keys[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return Ragged(sorted_keys[0], np.flatnonzero(begins))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and how often each occurs."""
    equal = group_sorted_keys(np.sort(keys))
    return equal.values[equal.starts], equal.lengths


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that hold ``limit`` in size at most, or else a single item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"),
        )
        yield slice(start, stop)
        start = stop


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Small numbers that are equal exactly where the matrix's rows are."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, data])
    return rows.dictionary_encode().indices.to_numpy()


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Each item's least connected item, given that before the links ``left`` to ``right``."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
    return roots


def hash_splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers one to one, by the finaliser of SplitMix64."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def iter_ngram_chunks(
    texts: Ragged, context: int, filler: int, size: int
) -> Iterator[tuple[Ragged, list[np.ndarray]]]:
    """Walk through texts of any length ``size`` symbols at a time, for work on n-grams.

    Each text is followed by ``context`` fillers that count as its own, so no n-gram joins two
    texts. A step yields its symbols by text, and the symbols 0 to ``context`` places before them.
    """
    padded = np.insert(texts.values, np.repeat(texts.offsets, context), filler)
    offsets = texts.offsets + context * np.arange(1, len(texts) + 2)
    for start in range(context, len(padded), size):
        stop = min(start + size, len(padded))
        earlier = [padded[start - back : stop - back] for back in range(context + 1)]
        yield Ragged(earlier[0], offsets.clip(start, stop) - start), earlier
