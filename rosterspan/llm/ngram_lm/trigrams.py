"""Trigram encoding that gives each word a distinct ID, regardless of vocabulary size.

Frequent words have globally shared IDs. Each text batch, parcel or shard assigns local IDs to its remaining words and
stores their hashes, which identify them across partitions.
"""

from typing import NamedTuple

import numpy as np

from rosterspan.llm.batches import Ragged, find_sorted_indexes, run_bounds

# Sentinel for words missing from a shard's lexicon. No stored trigram uses this ID.
UNKNOWN_WORD_ID = 1


class Lexicon(NamedTuple):
    """A word ID mapping. IDs below ``n_shared`` are global; the rest map to the sorted hashes in ``rare``."""

    n_shared: int
    rare: np.ndarray

    def names_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's global key: its shared ID if it has one, otherwise its hash."""
        global_keys = ids.astype(np.int64)
        is_rare = ids >= self.n_shared
        global_keys[is_rare] = self.rare[ids[is_rare] - self.n_shared]
        return global_keys

    def ids_of(self, names: np.ndarray) -> np.ndarray:
        rare_indexes = find_sorted_indexes(self.rare, names)
        is_shared = (names >= 0) & (names < self.n_shared)
        return np.where(
            is_shared,
            names,
            np.where(rare_indexes >= 0, self.n_shared + rare_indexes, UNKNOWN_WORD_ID),
        )

    @property
    def id_bits(self) -> int:
        return (self.n_shared + len(self.rare)).bit_length()


class Trigrams(NamedTuple):
    """Trigrams encoded with ``lexicon``. The three rows of ``ids`` hold the first, middle and last word IDs."""

    ids: np.ndarray
    lexicon: Lexicon

    def take(self, indexes: np.ndarray) -> "Trigrams":
        return Trigrams(self.ids.take(indexes, axis=1), self.lexicon)

    def trimmed(self) -> "Trigrams":
        """Return a copy with unused rare words pruned from the lexicon, preserving the relative order of IDs."""
        (n_shared, rare_hashes), ids = self.lexicon, self.ids.copy()
        rare_positions = np.flatnonzero(ids >= n_shared)
        used_ids, ranks = np.unique(ids.take(rare_positions), return_inverse=True)
        ids.put(rare_positions, n_shared + ranks)
        return Trigrams(ids, Lexicon(n_shared, rare_hashes[used_ids - n_shared]))

    def ids_in(self, target_lexicon: Lexicon) -> np.ndarray:
        (n_shared, rare_hashes), ids = self.lexicon, self.ids.copy()
        rare_positions = np.flatnonzero(ids >= n_shared)
        ids.put(
            rare_positions,
            target_lexicon.ids_of(rare_hashes)[ids.take(rare_positions) - n_shared],
        )
        return ids

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indexes for trie order (middle, first, last) and the run boundaries of equal trigrams."""
        (first, middle, last), bits = self.ids, self.lexicon.id_bits
        context_keys = middle.astype(np.int64) << bits | first
        if 3 * bits > 63:
            _, context_keys = np.unique(context_keys, return_inverse=True)
        sort_keys = context_keys << bits | last
        order = np.argsort(sort_keys)
        return order, run_bounds(sort_keys[order])

    def added_up(
        self, counts: np.ndarray | None = None
    ) -> tuple["Trigrams", np.ndarray]:
        """Return the sorted, distinct trigrams with their summed ``counts``, or their frequencies if none are given."""
        order, bounds = self.runs()
        totals = (
            np.diff(bounds)
            if counts is None
            else Ragged(counts[order], bounds).totals()
        )
        return self.take(order[bounds[:-1]]), totals


def merge_trigram_counts(
    partial_counts: list[tuple[Trigrams, np.ndarray]], n_shared: int
) -> tuple[Trigrams, np.ndarray]:
    """Remap partial trigram counts to a common lexicon and sum them by trigram."""
    if not partial_counts:
        return Trigrams(
            np.zeros((3, 0), np.int32), Lexicon(n_shared, np.zeros(0, np.int64))
        ), np.zeros(0, np.int64)
    rare_hashes = np.sort(
        np.concatenate([trigrams.lexicon.rare for trigrams, _ in partial_counts])
    )
    lexicon = Lexicon(n_shared, rare_hashes[run_bounds(rare_hashes)[:-1]])
    ids = np.concatenate(
        [trigrams.ids_in(lexicon) for trigrams, _ in partial_counts], axis=1
    )
    return Trigrams(ids, lexicon).added_up(
        np.concatenate([counts for _, counts in partial_counts])
    )
