"""A single model shard: a trie of trigrams, partitioned by middle word.

The top level holds the middle words. Each has as children its next words (*followers*) and its previous words
(*histories*), and each history has as children the words that follow that two-word context. The trigram level stores
each word as its rank among the middle word's followers, which is much smaller than a word ID (Pibiri and Venturini,
"Handling massive n-gram datasets efficiently", 2019). The model uses interpolated modified Kneser-Ney smoothing with a
given unigram distribution as the lowest order.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterspan.llm.batches import Ragged, run_bounds, prefix_sums
from rosterspan.llm.ngram_lm.elias_fano import EliasFano, encode
from rosterspan.llm.ngram_lm.smoothing import Contexts, SmoothingStats, interpolate
from rosterspan.llm.ngram_lm.trigrams import Trigrams

ID_BITS = 31
ID_MASK = (1 << ID_BITS) - 1
QUANTISER_STEPS = 256


def pack_bigram_keys(middle_ids: np.ndarray, adjacent_ids: np.ndarray) -> np.ndarray:
    """Pack pairs of word IDs into int64 keys that sort by middle word first."""
    return middle_ids.astype(np.int64) << ID_BITS | adjacent_ids


class TrieLevel:
    """One trie level, storing a label and a quantised value for each node, grouped by parent.

    Labels are sorted within each parent. Offsetting them by the previous parent's last stored label makes the whole
    sequence monotonic, as Elias-Fano encoding requires.
    """

    def __init__(
        self,
        pointers: memoryview,
        labels: memoryview,
        codes: memoryview,
        codebook: memoryview,
    ):
        self._pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)
        self._codes = np.frombuffer(codes, np.uint8)
        self._codebook = np.frombuffer(codebook, np.float64)

    @staticmethod
    def encode(children: Ragged, values: np.ndarray) -> dict[str, bytes]:
        max_labels = np.append(children.values, 0)[children.offsets[1:] - 1]
        label_offsets = prefix_sums(np.where(children.lengths > 0, max_labels + 1, 0))[
            :-1
        ]
        values = values if len(values) else np.zeros(1)
        labels = np.concatenate(
            [[0], np.repeat(label_offsets + 1, children.lengths) + children.values]
        )
        codes = (
            (values - values.min()) * ((QUANTISER_STEPS - 1) / (np.ptp(values) or 1))
        ).astype(np.uint8)
        codebook = np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
        return {
            "pointers": encode(children.offsets),
            "labels": encode(labels),
            "codes": codes.tobytes(),
            "codebook": codebook.tobytes(),
        }

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and sibling rank of each (parent, label) pair, or -1 if it is not found."""
        nodes = np.full(len(parents), -1)
        ranks = np.full(len(parents), -1)
        valid_indexes = np.flatnonzero((parents >= 0) & (labels >= 0))
        bounds = run_bounds(parents[valid_indexes])
        run_parents = parents[valid_indexes[bounds[:-1]]]
        run_lengths = np.diff(bounds)
        starts = self._pointers[run_parents]
        ends = self._pointers[run_parents + 1]
        positions = (
            self._labels.index_of(
                np.repeat(self._labels[starts] + 1, run_lengths) + labels[valid_indexes]
            )
            - 1
        )
        is_child = (positions >= 0) & (positions < np.repeat(ends, run_lengths))
        nodes[valid_indexes] = np.where(is_child, positions, -1)
        ranks[valid_indexes] = np.where(
            is_child, positions - np.repeat(starts, run_lengths), -1
        )
        return nodes, ranks

    def numbers(self, nodes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        return np.where(nodes >= 0, self._codebook[self._codes[nodes]], default)


class Trie(NamedTuple):
    """A compressed trigram trie for one shard.

    ``middles`` and ``histories`` store log10 back-off weights; ``followers`` and ``trigrams`` store log10
    probabilities. ``rare`` holds the hashes of words with shard-local IDs, and ``rare_counts`` holds the corpus-wide
    counts of those that occur as followers.
    """

    middles: TrieLevel
    followers: TrieLevel
    histories: TrieLevel
    trigrams: TrieLevel
    rare: np.ndarray
    rare_counts: np.ndarray

    @classmethod
    def view(cls, batch: pa.RecordBatch) -> "Trie":
        """Return a zero-copy view of a record batch produced by ``build_trie``."""
        rows, rare_hashes, rare_counts = (column.values for column in batch.columns)
        levels = (
            TrieLevel(
                **{name: memoryview(value.as_buffer()) for name, value in row.items()}
            )
            for row in rows
        )
        return cls(*levels, rare_hashes.to_numpy(), rare_counts.to_numpy())

    def log_probabilities(
        self, ids: np.ndarray, unigram_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 P(last | first, middle) and log10 P(last | middle) for each trigram.

        If the bigram is stored only in another shard, both values are underestimated by the same amount. Lookups are
        fastest when the input is sorted in trie order.
        """
        first, middle, last = ids.astype(np.int64)
        middle_nodes = self._descend(self.middles, np.zeros_like(middle), middle)
        history_nodes = self._descend(
            self.histories, middle_nodes, middle << ID_BITS | first
        )
        follower_nodes, ranks = self.followers.find(middle_nodes, last)
        trigram_nodes, _ = self.trigrams.find(history_nodes, ranks)
        bigram_log_probs = self.followers.numbers(
            follower_nodes,
            self.middles.numbers(middle_nodes, 0.0) + np.log10(unigram_probs[last]),
        )
        return (
            self.trigrams.numbers(
                trigram_nodes,
                self.histories.numbers(history_nodes, 0.0) + bigram_log_probs,
            ),
            bigram_log_probs,
        )

    @staticmethod
    def _descend(
        level: TrieLevel, parents: np.ndarray, prefixes: np.ndarray
    ) -> np.ndarray:
        """Find the node for the last word of each prefix, looking up consecutive duplicates only once."""
        bounds = run_bounds(prefixes)
        nodes, _ = level.find(parents[bounds[:-1]], prefixes[bounds[:-1]] & ID_MASK)
        return np.repeat(nodes, np.diff(bounds))


def build_trie(
    trigrams: Trigrams,
    counts: np.ndarray,
    split_bigrams: tuple[np.ndarray, np.ndarray],
    smoothing: SmoothingStats,
    unigram_probs: np.ndarray,
    rare_counts: np.ndarray,
) -> pa.RecordBatch:
    """Smooth the counts of sorted, distinct trigrams and serialise the trie levels and rare words as a single row.

    ``smoothing`` lists this shard's middle words that are split across shards. ``split_bigrams`` holds the keys and
    corpus-wide continuation counts of their bigrams, limited to those that end a trigram in this shard or are assigned
    to it.
    """
    first, middle, last = trigrams.ids
    history_bounds = run_bounds(pack_bigram_keys(middle, first))
    history_keys = pack_bigram_keys(
        middle[history_bounds[:-1]], first[history_bounds[:-1]]
    )
    # Continuation counts: count each bigram once per distinct preceding word.
    keys = np.concatenate([pack_bigram_keys(middle, last), split_bigrams[0]])
    bigram_keys, inverse, bigram_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    bigram_indexes = inverse[: len(counts)]
    bigram_counts[inverse[len(counts) :]] = split_bigrams[1]
    middle_ids = np.sort(np.concatenate([bigram_keys >> ID_BITS, smoothing.middles]))
    middle_ids = middle_ids[run_bounds(middle_ids)[:-1]]

    def group_by_middle_word(packed_keys: np.ndarray) -> Ragged:
        return Ragged(
            packed_keys & ID_MASK,
            np.append(
                np.searchsorted(packed_keys, middle_ids << ID_BITS), len(packed_keys)
            ),
        )

    followers = group_by_middle_word(bigram_keys)
    ranks = np.arange(len(bigram_keys)) - followers.offsets[followers.rows]

    grouped_counts = Ragged(bigram_counts, followers.offsets)
    discounts = smoothing.bigram_discounts
    contexts = Contexts.of(grouped_counts, discounts)
    split_indexes = np.searchsorted(middle_ids, smoothing.middles)
    contexts.totals[split_indexes], contexts.taken[split_indexes] = smoothing.contexts
    bigram_probs, middle_weights = interpolate(
        grouped_counts, discounts, contexts, unigram_probs[followers.values]
    )
    grouped_counts = Ragged(counts, history_bounds)
    discounts = smoothing.trigram_discounts
    trigram_probs, history_weights = interpolate(
        grouped_counts,
        discounts,
        Contexts.of(grouped_counts, discounts),
        bigram_probs[bigram_indexes],
    )
    levels = (
        (Ragged.of_lengths(middle_ids, np.array([len(middle_ids)])), middle_weights),
        (followers, bigram_probs),
        (group_by_middle_word(history_keys), history_weights),
        (Ragged(ranks[bigram_indexes], history_bounds), trigram_probs),
    )
    encoded_levels = pa.array(
        [TrieLevel.encode(children, np.log10(values)) for children, values in levels]
    )
    downcast_counts = rare_counts.astype(np.min_scalar_type(rare_counts.max(initial=0)))
    columns = {
        "levels": encoded_levels,
        "rare": trigrams.lexicon.rare,
        "rare_counts": downcast_counts,
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )
