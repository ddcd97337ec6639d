"""Represent texts as sorted arrays of shingle hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from rosterspan.llm.batches import (
    Ragged,
    hash_items,
    hash_strings,
    prefix_sums,
    split_words,
)

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = split_words(texts)
    n_words = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad between texts to complete the single shingle of a short text.
    padded = np.zeros(len(words.codes) + width * len(texts), np.int64)
    positions = np.arange(len(words.codes)) + width * words.rows
    padded[positions] = hash_strings(words.distinct)[words.codes]

    hashes = np.zeros(len(padded) - width + 1, np.int64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes ^= padded[offset : offset + len(hashes)]

    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    is_shingle_start = (
        np.arange(len(positions)) < (prefix_sums(n_words)[:-1] + n_shingles)[words.rows]
    )
    return _sort_and_deduplicate(
        Ragged.of_lengths(hashes[positions[is_shingle_start]], n_shingles)
    )


def compute_set_ids(sets: Ragged) -> np.ndarray:
    """Hash each set to a 64-bit id, shared by texts that differ only in case, spacing or repetition."""
    return hash_items(sets.values[start:end] for start, end in pairwise(sets.offsets))


def intersection_sizes(sorted_values: np.ndarray, others: Ragged) -> np.ndarray:
    """Return the intersection size of each row of ``others`` with a non-empty array sorted in ascending order."""
    nearest = sorted_values[np.searchsorted(sorted_values[:-1], others.values)]
    return Ragged(nearest == others.values, others.offsets).totals()


def _sort_and_deduplicate(rows: Ragged) -> Ragged:
    for start, end in pairwise(rows.offsets):
        rows.values[start:end].sort()
    is_new = np.ones(len(rows.values) + 1, bool)
    is_new[1:-1] = rows.values[1:] != rows.values[:-1]
    is_new[rows.offsets] = True
    return rows.where(is_new[:-1])
