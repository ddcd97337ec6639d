"""Numpy and Arrow helpers for the work inside a task, which takes a bounded amount of text at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """The words of several texts in order, each as its index into ``distinct`` and the row that it stands in."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


class Ragged(NamedTuple):
    """One array for each row, laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_lists(cls, lists: pa.Array, for_null: int = 0) -> "Ragged":
        """From Arrow lists of integers. A null list counts as an empty one, and a null in a list as ``for_null``."""
        return cls.of_lengths(
            lists.flatten().fill_null(for_null).to_numpy(), _list_lengths(lists)
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """The bytes of an Arrow string or binary array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        offsets = prefix_sums(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values that ``keep`` marks."""
        return Ragged(self.values[keep], prefix_sums(keep)[self.offsets])

    def totals(self) -> np.ndarray:
        """The sum of each row's integers."""
        return np.diff(prefix_sums(self.values)[self.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... and all of ``values``."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def run_bounds(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    changes = np.ones(len(ordered) + 1, bool)
    changes[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def find_sorted_indexes(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    found = np.searchsorted(ordered[:-1], wanted)
    return np.where(ordered[found] == wanted, found, -1)


def group_indexes(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct one of the non-negative ``targets``, with the ascending indexes at which it stands."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_bounds(targets[order])):
        yield int(targets[order[start]]), order[start:end]


def pack_into_buckets(records: np.ndarray, key: str, n_buckets: int) -> pa.RecordBatch:
    """Structured records as one row of ``bucket`` and ``parcel`` for each remainder of their key.

    A shuffle pays for every row, and for records of a few bytes that costs more than their content.
    """
    dealt = {
        bucket: records[members].tobytes()
        for bucket, members in group_indexes(records[key] % n_buckets)
    }
    return pa.record_batch(
        {
            "bucket": pa.array(dealt, pa.int32()),
            "parcel": pa.array(dealt.values(), pa.binary()),
        }
    )


def unpack_binary_column(cells: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """The values in the binary cells that are not null, end to end."""
    return Ragged.of_bytes(cells.drop_null().combine_chunks()).values.view(kind)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], Ragged(counts[order], bounds).totals()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` in a column of texts or lists, besides its first row."""
    for batch in batches:
        cells = batch[column]
        is_list = pa.types.is_list(cells.type)
        sizes = (
            _list_lengths(cells) * np.int64(8)
            if is_list
            else pc.binary_length(cells).to_numpy()
        )
        for start, end in pairwise(run_bounds(prefix_sums(sizes)[1:] // max_bytes)):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> EncodedWords:
    """The words of ``texts``, with A to Z in lower case."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    pieces = lists.flatten()
    is_word = pc.greater(pc.binary_length(pieces), 0)
    coded = pieces.filter(is_word).dictionary_encode()
    return EncodedWords(
        coded.dictionary,
        coded.indices.to_numpy(),
        pc.list_parent_indices(lists).filter(is_word).to_numpy(),
    )


def hash_items(items: Iterable[bytes | np.ndarray]) -> np.ndarray:
    """A signed 64-bit hash of each item's bytes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64).view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return hash_items(strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
