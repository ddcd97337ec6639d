"""Word counting and word ID assignment for the trigram tries.

Each text is padded with two boundary tokens at the start and one at the end. The most frequent words get their IDs
from a bounded lookup table available to every task. All other words are identified by hash, and their counts come
from the full word count table, which stays distributed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.batches import (
    Ragged,
    sum_by_key,
    hash_strings,
    find_sorted_indexes,
    prefix_sums,
    slice_batches,
    split_words,
)
from rosterspan.llm.cluster import Batches, map_batches
from rosterspan.llm.frequent import collect_most_frequent
from rosterspan.llm.ngram_lm.trigrams import UNKNOWN_WORD_ID, Lexicon, Trigrams

BOUNDARY, RARE, FIRST_WORD = 0, UNKNOWN_WORD_ID, 2
MAX_WORDS = (1 << 20) - FIRST_WORD
PSEUDO_COUNT = 0.1
WORDS_PER_FLUSH = 2_000_000


class Vocabulary(NamedTuple):
    """The sorted ``hashes`` of the frequent words, their ``ids``, and the training ``counts`` indexed by ID."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    n_rare_words: int

    @property
    def n_tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def smoothed_total(self) -> float:
        """The total token count after additive smoothing, including one pseudo-count for unseen words."""
        n_distinct = len(self.hashes) + self.n_rare_words + bool(self.counts[BOUNDARY])
        return self.n_tokens + PSEUDO_COUNT * (n_distinct + 1)

    def unigram(self, rare_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for shared IDs, then rare words. ``UNKNOWN_WORD_ID`` is treated as unseen."""
        smoothed_counts = np.concatenate([self.counts, rare_counts]) + PSEUDO_COUNT
        smoothed_counts[UNKNOWN_WORD_ID] = PSEUDO_COUNT
        return smoothed_counts / self.smoothed_total

    def tokenize(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's token IDs, including the trailing boundary token, and its rare word hashes."""
        words = split_words(texts)
        hashes = hash_strings(words.distinct)
        order = np.argsort(hashes)
        vocab_indexes = find_sorted_indexes(self.hashes, hashes[order])
        distinct_ids = np.full(len(hashes), RARE)
        distinct_ids[order[vocab_indexes >= 0]] = self.ids[
            vocab_indexes[vocab_indexes >= 0]
        ]

        word_ids = distinct_ids[words.codes]
        n_words = np.bincount(words.rows, minlength=len(texts))
        tokens = np.full(len(word_ids) + len(texts), BOUNDARY)
        tokens[np.arange(len(word_ids)) + words.rows] = word_ids
        rare_positions = np.flatnonzero(word_ids == RARE)
        rare_words = Ragged(
            hashes[words.codes[rare_positions]],
            np.searchsorted(rare_positions, prefix_sums(n_words)),
        )
        return Ragged.of_lengths(tokens, n_words + 1), rare_words

    def trigrams(self, texts: pa.Array) -> tuple[Trigrams, np.ndarray]:
        """Return the trigram ending at each token and the index of its source row."""
        tokens, rare_words = self.tokenize(texts)
        rare_hashes, ranks = np.unique(rare_words.values, return_inverse=True)
        last = tokens.values.astype(np.int32)
        last[last == RARE] = len(self.counts) + ranks
        middle = np.roll(last, 1)
        first = np.where(middle == BOUNDARY, BOUNDARY, np.roll(last, 2))
        return (
            Trigrams(
                np.stack([first, middle, last]), Lexicon(len(self.counts), rare_hashes)
            ),
            tokens.rows,
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Count word occurrences in the ``text`` column. The output ``word`` column holds 64-bit hashes."""
    return (
        map_batches(texts, _count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def build_vocabulary(
    word_counts: DataFrame, n_texts: int, max_words: int = MAX_WORDS
) -> Vocabulary:
    """Assign shared IDs to up to ``max_words`` of the most frequent words, in descending order of frequency."""
    if not 0 <= max_words <= MAX_WORDS:
        raise ValueError(f"max_words must be from 0 to {MAX_WORDS}")
    n_words, n_tokens = word_counts.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    top_words = collect_most_frequent(word_counts, "n", max_words).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    hashes = top_words["word"].to_numpy()
    top_counts = top_words["n"].to_numpy()
    order = np.argsort(hashes)
    counts = np.concatenate([[n_texts, n_tokens - top_counts.sum()], top_counts])
    return Vocabulary(
        hashes[order],
        (order + FIRST_WORD).astype(np.int32),
        counts,
        n_words - len(hashes),
    )


def _count_words(batches: Batches) -> Batches:
    hashes, counts = [], []

    def flush() -> pa.RecordBatch:
        totals = sum_by_key(np.concatenate(hashes), np.concatenate(counts))
        hashes.clear()
        counts.clear()
        return pa.record_batch(list(totals), ["word", "n"])

    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        hashes.append(hash_strings(words.distinct))
        counts.append(np.bincount(words.codes))
        if sum(map(len, hashes)) > WORDS_PER_FLUSH:
            yield flush()
    if hashes:
        yield flush()
