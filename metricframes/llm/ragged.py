"""Variable-length rows stored as flat NumPy arrays, for vectorised text processing in tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time, since intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20
# Lower limit for tasks that already hold a shard of texts or a large model in memory.
PART_BYTES = 1 << 18


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build from flat values and row sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Ragged":
        """Build from the bytes of a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an array of numeric lists. Nulls become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def from_parts(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        values, sizes = zip(*((part.values, part.sizes) for part in parts))
        return cls.from_sizes(np.concatenate(values), np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def parts(self) -> Iterator["Ragged"]:
        """Yield one or more chunks of whole rows, each at most ``PART_BYTES`` plus one row."""
        split_points = 1 + np.flatnonzero(
            np.diff(self.offsets[:-1] * self.values.itemsize // PART_BYTES)
        )
        for start, end in pairwise([0, *split_points.tolist(), len(self)]):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value``, an array aligned with ``values``, within each row."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(self))
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered:
            row.sort()
        bounds = ordered.run_bounds()
        return Ragged(
            ordered.values[bounds[:-1]], np.searchsorted(bounds, self.offsets)
        ), np.diff(bounds)

    def run_bounds(self) -> np.ndarray:
        """Return the start of each run of equal values within a row, then the last run's end."""
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = self.values[1:] != self.values[:-1]
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that each cover at most ``max_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def small_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], max_bytes)
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, for character operations."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to whole texts as an Arrow UDF, in slices of bounded byte size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_by_bytes(texts)])

    return F.arrow_udf(apply_in_slices, return_type)(text)
